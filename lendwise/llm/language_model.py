"""Log-probabilities of texts under a backoff n-gram model of the corpus.

An n-gram's probability is smoothed with that of the n-gram without its first
token: p(w | h) = (c(hw) + k p(w | h')) / (c(h) + k).  As an automaton, known
contexts are states, known n-grams are arcs, and each state has a failure arc to
the next shorter context that costs k / (c(h) + k).  A text is read from left to
right; each token takes failure arcs until some state has an arc for it.

The model grows with the corpus, so no task holds it whole.  Texts are dealt
into chunks.  Each chunk asks for the corpus counts of its own n-grams, which
are summed by ranges of their hashes, and builds the part of the automaton that
its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from lendwise.llm.words import chunks, scan, window_hashes, word_hashes
from lendwise.sources.tables import read_table

#: Bytes of text that one chunk holds on average.
CHUNK_BYTES = 8_000_000

#: Weight of the shorter context, in occurrences.
STRENGTH = 1000.0

#: Tokens read one after another; all pieces of a chunk are read side by side.
PIECE = 512

#: Stands for the end of a text, and for its beginning as a context.
_END = np.uint64(0x5EED0E9D)

_TOKENS = "token long, n long"
_REQUESTS = "chunk int, part int, size int, keys binary, own binary"
_ANSWERS = "chunk int, part int, size int, totals binary"


@dataclass
class Grams:
    """The distinct n-grams of one length: sorted hashes, where each is found, and how often texts to learn from have it.

    ``which[i]`` is the number of the n-gram that ends at token i, or -1.
    """

    keys: np.ndarray
    example: np.ndarray
    which: np.ndarray
    counts: np.ndarray


@dataclass
class Sequences:
    """Tokens of several texts in a row, each between two end marks; ``scored`` leaves out the first mark."""

    tokens: np.ndarray
    text: np.ndarray
    scored: np.ndarray

    def grams(self, size: int, learn: np.ndarray) -> Grams:
        ends = np.flatnonzero(self.text[size - 1 :] == self.text[: len(self.text) - size + 1]) + size - 1
        keys, first, number = np.unique(window_hashes(self.tokens, size)[ends - size + 1], return_index=True, return_inverse=True)
        which = np.full(len(self.tokens), -1)
        which[ends] = number
        counts = np.bincount(number, learn[self.text[ends]] & self.scored[ends], len(keys)).astype(np.int64)
        return Grams(keys, ends[first], which, counts)


def sequences(texts: pa.Array) -> Sequences:
    words = scan(texts, lower=True)
    sizes = words.counts + 2
    text = np.repeat(np.arange(len(texts)), sizes)
    tokens = np.full(len(text), _END)
    scored = np.ones(len(text), bool)
    scored[np.cumsum(sizes) - sizes] = False
    tokens[np.arange(len(words.starts)) + 2 * np.repeat(np.arange(len(texts)), words.counts) + 1] = word_hashes(words)
    return Sequences(tokens, text, scored)


# ---------------------------------------------------------------------------
# The automaton


@dataclass
class Automaton:
    """Arcs sorted by ``state * tokens + token``; state 0 has an arc for every token."""

    tokens: int
    arcs: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    failure: np.ndarray
    failure_weight: np.ndarray

    def read(self, token: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Read the spans of ``token`` side by side from state 0; yields positions and their log-probabilities."""
        longest_first = np.argsort(starts - stops, kind="stable")
        starts, lengths = starts[longest_first], (stops - starts)[longest_first]
        state = np.zeros(len(starts), np.int64)
        for step in range(lengths.max(initial=0)):
            at = starts[: np.searchsorted(-lengths, -step)] + step
            cost, open_ = np.zeros(len(at)), np.arange(len(at))
            while len(open_):
                wanted = state[open_] * self.tokens + token[at[open_]]
                arc = np.searchsorted(self.arcs, wanted)
                found = self.arcs[np.minimum(arc, len(self.arcs) - 1)] == wanted
                done, arc = open_[found], arc[found]
                cost[done] += self.weight[arc]
                state[done] = self.target[arc]
                open_ = open_[~found]
                cost[open_] += self.failure_weight[state[open_]]
                state[open_] = self.failure[state[open_]]
            yield at, cost


def automaton(grams: list[Grams], unigram: np.ndarray, strength: float) -> Automaton:
    """The automaton of n-grams whose ``counts`` are those of the corpus.

    ``grams`` are those of length 1, 2 and so on; ``unigram`` has the
    probability of each token by itself.
    """
    tokens, order = len(unigram), len(grams)
    states = 1
    state_of, arcs, target, weight = [], [], [], []
    failure, failure_weight = [np.zeros(1, np.int64)], [np.zeros(1)]
    probability = unigram
    for size, found in enumerate(grams, start=1):
        known = np.flatnonzero(found.counts)
        at = found.example
        shorter = np.zeros(len(at), np.int64)
        source, used = shorter, np.arange(len(at))
        if size > 1:
            before, less = grams[size - 2].which[at - 1], grams[size - 2].which[at]
            context = grams[size - 2].counts[before]
            probability = (found.counts + strength * probability[less]) / (context + strength)
            source, shorter, used = state_of[-1][before], state_of[-1][less], known
        own = shorter.copy()
        if size < order:
            own[known] = states + np.arange(len(known))
            states += len(known)
            failure.append(shorter[known])
            failure_weight.append(np.log10(strength / (found.counts[known] + strength)))
        state_of.append(own)
        arcs.append(source[used] * tokens + grams[0].which[at[used]])
        target.append(own[used])
        weight.append(np.log10(probability[used]))
    arcs, target, weight = map(np.concatenate, (arcs, target, weight))
    sorted_ = np.argsort(arcs)
    return Automaton(tokens, arcs[sorted_], target[sorted_], weight[sorted_], np.concatenate(failure), np.concatenate(failure_weight))


def log_probabilities(found: Sequences, grams: list[Grams], model: Automaton) -> np.ndarray:
    """Log10 probability of each token after those before it; 0 for the mark before a text.

    Long texts are read in pieces.  A state depends on the last tokens only, so
    a piece starts that many tokens early to be in the state that the piece
    before ends in.  The piece before reads these tokens later, and its result stays.
    """
    first = np.flatnonzero(~found.scored)
    ends = np.append(first[1:], len(found.tokens))
    own = np.flatnonzero(found.scored & ((np.arange(len(found.tokens)) - first[found.text] - 1) % PIECE == 0))
    stops = np.minimum(np.append(own[1:], len(found.tokens)), ends[found.text[own]])
    starts = np.maximum(own - len(grams) + 1, first[found.text[own]])
    out = np.zeros(len(found.tokens))
    for at, cost in model.read(grams[0].which, starts, stops):
        out[at] = cost
    return np.where(found.scored, out, 0.0)


# ---------------------------------------------------------------------------
# Counts of the corpus


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Eight-byte values as one binary value for each range between two cuts.

    All first bytes come first, then all second ones and so on: sorted hashes and
    small counts then hold long runs, which shuffles compress.
    """
    planes = lambda part: part.view(np.uint8).reshape(-1, 8).T.tobytes()
    return pa.array([planes(values[a:b]) for a, b in pairwise(cuts)], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in a row, and the cuts between the rows."""
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T for x in column]
    values = np.ascontiguousarray(np.concatenate(parts or [np.zeros((0, 8), np.uint8)]))
    return values.view(kind).ravel(), np.append(0, np.cumsum([len(part) for part in parts], dtype=np.int64))


def _all_grams(table: pa.Table, order: int) -> tuple[Sequences, list[Grams]]:
    found = sequences(table.column("text"))
    learn = table.column("learn").to_numpy()
    return found, [found.grams(size, learn) for size in range(1, order + 1)]


def _requests(order: int, parts: int):
    """A chunk's n-grams and their counts in it, dealt into parts by ranges of their hashes."""

    def run(table: pa.Table) -> pa.Table:
        bounds = np.array([(part << 64) // parts for part in range(parts)], np.uint64)
        rows = []
        for size, grams in enumerate(_all_grams(table, order)[1], start=1):
            cuts = np.append(np.searchsorted(grams.keys, bounds), len(grams.keys))
            same = lambda value: pa.array(np.full(parts, value, np.int32))
            columns = [same(table.column("chunk")[0].as_py()), pa.array(np.arange(parts, dtype=np.int32)), same(size)]
            columns += [_packed(grams.keys, cuts), _packed(grams.counts, cuts)]
            rows.append(pa.table(columns, ["chunk", "part", "size", "keys", "own"]).filter(pa.array(np.diff(cuts) > 0)))
        return pa.concat_tables(rows)

    return run


def _answers(table: pa.Table) -> pa.Table:
    """For every n-gram asked for, its count in all chunks together."""
    keys, cuts = _unpacked(table.column("keys"), np.uint64)
    own, _ = _unpacked(table.column("own"), np.int64)
    _, number = np.unique(keys, return_inverse=True)
    totals = np.bincount(number, own)[number].astype(np.int64)
    return table.select(["chunk", "part", "size"]).append_column("totals", _packed(totals, cuts))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in chunks(batches, "text", CHUNK_BYTES):
        found = sequences(table.column("text")).grams(1, np.ones(table.num_rows, bool))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys.view(np.int64)), pa.array(found.counts)], ["token", "n"])


def _scores(order: int, strength: float, types: int, total: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        found, grams = _all_grams(table, order)
        answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
        totals, _ = _unpacked(answers.column("totals"), np.int64)
        for one, counts in zip(grams, np.split(totals, np.cumsum([len(g.keys) for g in grams])[:-1])):
            one.counts = counts
        unigram = (grams[0].counts + 1) / (total + types + 1)
        logs = log_probabilities(found, grams, automaton(grams, unigram, strength))
        token, texts = grams[0].which, table.num_rows
        summed = lambda values: np.bincount(found.text, np.where(found.scored, values, 0), texts)
        columns = {
            "row": table.column("row"),
            "n_tokens": summed(1).astype(np.int64),
            "n_known": summed(grams[0].counts[token] > 0).astype(np.int64),
            "base_score": summed(np.log10(unigram)[token]),
            "score": summed(logs),
        }
        return pa.table(columns)

    return run


def text_scores(docs: DataFrame, learn: Column, order: int = 2, strength: float = STRENGTH) -> DataFrame:
    """Log10 probability of every text of ``docs`` under a model of those that ``learn`` is true for.

    Tokens are words, with A-Z in lower case, and one end of each text.  A token
    counts as known if a text to learn from has it; all others share the
    probability of one.  Returns ``row`` (a struct of the other columns, whatever
    their names), ``n_tokens``, ``n_known``, ``train_tokens`` (all tokens
    learned from), ``base_score`` (each token by itself) and ``score`` (each
    after up to ``order`` - 1 others).

    Null and empty texts consist of their end.  Repeated rows count and are
    scored each time.  Without texts to learn from, all tokens are equally likely.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = rows.where("learn").select("text").mapInArrow(_tokens, _TOKENS).groupBy("token").agg(F.sum("n").alias("n"))
    types, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // CHUNK_BYTES + 1

    chunk = F.pmod(F.xxhash64("row", "text"), F.lit(parts)).cast("int")
    # Read twice below, by equal plans, so that the texts are shuffled once.
    dealt = rows.withColumn("chunk", chunk).repartition(parts, "chunk")
    requests = dealt.groupBy("chunk").applyInArrow(_requests(order, parts), _REQUESTS)
    answers = requests.repartition(parts, "part").groupBy("part").applyInArrow(_answers, _ANSWERS)
    kinds = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    schema = StructType([rows.schema["row"]])
    for name, kind in kinds.items():
        schema = schema.add(name, kind)
    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_scores(order, strength, types, total), schema)
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model that never saw the held-out seventh."""
    held_out = lambda doc_id: F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return text_scores(docs, ~held_out(F.col("doc_id"))).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
