"""Removal of word sequences that occur more than once in a corpus.

The corpus is treated as one suffix tree that is cut at ``length`` words: a
node at that depth with two or more suffixes below it is a repeat, and longer
repeats show as repeats that overlap.  The tree is built in parts:

1. Every suffix gets a prefix of variable length, which ends with the least
   (by hash) short phrase among its first ``length`` words.  Equal suffixes
   have equal prefixes, neighbouring suffixes mostly end on the same phrase,
   and so a run of suffixes travels as one row.
2. A first pass sends only a hashed name of each suffix's path, as all its
   words would take many times the size of the corpus.  Equal names show where
   texts may repeat.
3. A second pass sends the words of these places, and builds their subtrees on
   the words.  Suffixes whose names were equal by chance part there, so that
   only real repeats are cut.
4. In both passes each map task first finds repeats among its own texts and
   sends every path only once, so that a passage found everywhere costs a
   subtree one path for each map chunk, not one for each document.
5. A phrase below which more suffixes lie than a task should hold is split by
   bits of the path names.  Equal suffixes have equal names and still meet.
   Which phrases these are is estimated beforehand from a part of the suffixes;
   the estimate decides where paths go, not which repeats are found.
6. The rows are sorted by phrase within the shuffle's partitions, and subtrees
   are built for as many phrases at a time as fit into memory.  Their inner
   nodes at full depth give the repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.words import chunks, mixed, scan, spaced, text_slices, window_hashes, word_codes, word_hashes
from lendwise.sources.tables import read_table

#: Words of the phrase that ends a suffix's prefix, at most.
PHRASE_WORDS = 8

#: Bytes of text that a map task looks at together, and suffixes whose subtrees are built together.
CHUNK_BYTES = 5_000_000
SUBTREE_SUFFIXES = 1_000_000

#: Bytes kept of a path's name, which follow the phrase's 64 bits.  Names only have to be rarely equal by chance.
NAME_BYTES = 4

_PATHS = "phrase long, doc long, start long, suffixes long, path binary"
_SPANS = "doc long, start long, suffixes long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def _repeated(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each name, whether it occurs again anywhere, and whether it is the one occurrence that stands for all."""
    order = np.argsort(names)
    same = names[order[1:]] == names[order[:-1]]
    again, stands = np.zeros(len(names), bool), np.ones(len(names), bool)
    again[order[1:]] = same
    stands[order[1:]] = ~same
    again[order[:-1]] |= same
    return again, stands


def _runs(wanted: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest runs of wanted positions with equal keys."""
    new = np.ones(len(wanted), bool)
    new[1:] = ~wanted[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(wanted & new)
    ends = np.flatnonzero(wanted & np.append(new[1:] | ~wanted[1:], True)) if len(wanted) else starts
    return starts, ends - starts + 1


def _suffixes(texts: pa.Array, length: int) -> tuple[np.ndarray, ...] | None:
    """Text, first word, phrase and name of every suffix of at least ``length`` words."""
    words = scan(texts)
    hashes = word_hashes(words)
    if len(hashes) < length:
        return None
    doc = np.repeat(np.arange(len(texts)), words.counts)
    whole = np.flatnonzero(doc[: len(doc) - length + 1] == doc[length - 1 :])
    phrase = min(PHRASE_WORDS, length)
    phrases = _sliding_min(window_hashes(hashes, phrase), length - phrase + 1)[whole]
    return doc[whole], whole - words.first[doc[whole]], phrases, window_hashes(hashes, length)[whole]


def _split(phrases: np.ndarray, names: np.ndarray, parts: dict[int, int]) -> np.ndarray:
    """The phrases, where those in ``parts`` become that many different ones by the bits of the names."""
    if not parts or not len(phrases):
        return phrases
    large = np.array(sorted(parts), np.uint64)
    at = np.minimum(np.searchsorted(large, phrases), len(large) - 1)
    wanted = np.flatnonzero(large[at] == phrases)
    counts = np.array([parts[int(p)] for p in large], np.uint64)[at[wanted]]
    phrases = phrases.copy()
    phrases[wanted] = mixed(phrases[wanted] + np.uint64(1) + mixed(names[wanted]) % counts)
    return phrases


def _suffix_rows(ids: np.ndarray, texts: pa.Array, length: int, parts: dict[int, int]) -> pa.RecordBatch | None:
    """Paths of the texts' suffixes, one for equal suffixes, and the repeats found among these texts."""
    if (found := _suffixes(texts, length)) is None:
        return None
    doc, start, phrases, names = found
    phrases = _split(phrases, names, parts)
    again, stands = _repeated(names)
    at, size = _runs(stands, phrases, doc)
    found, found_size = _runs(again, doc)
    kept = names[stands].view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES].tobytes()
    ends = np.cumsum(size) * NAME_BYTES
    binary = pa.Array.from_buffers(
        pa.binary(), len(at), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(kept)]
    )
    no_phrase = mixed(found.astype(np.uint64))  # spreads the rows
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([phrases[at], no_phrase]).view(np.int64)),
            pa.array(ids[doc[np.concatenate([at, found])]]),
            pa.array(start[np.concatenate([at, found])]),
            pa.array(np.concatenate([size, found_size])),
            pa.concat_arrays([binary, pa.nulls(len(found), pa.binary())]),
        ],
        ["phrase", "doc", "start", "suffixes", "path"],
    )


def _counted(length: int, every: int):
    """Phrases of about one in ``every`` suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            if (found := _suffixes(chunk.column("text").combine_chunks(), length)) is not None:
                doc, start, phrases, names = found
                ids = chunk.column("doc").to_numpy().view(np.uint64)
                taken = np.flatnonzero(mixed(ids[doc] + start.astype(np.uint64)) % np.uint64(every) == 0)
                # Equal suffixes of a chunk travel once.
                _, first = np.unique(names[taken], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrases[taken][first].view(np.int64))], ["phrase"])

    return run


def _large_phrases(docs: DataFrame, length: int, limit: int) -> dict[int, int]:
    """Phrases with more than ``limit`` suffixes, and into how many parts each is split."""
    every = max(1, limit // 1000)
    counts = docs.select("doc", "text").mapInArrow(_counted(length, every), "phrase long").groupBy("phrase").count()
    large = counts.where(F.col("count") * every > limit).collect()
    return {r["phrase"] % 2**64: -(-2 * r["count"] * every // limit) for r in large}


def _paths(length: int, parts: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            ids = chunk.column("doc").to_numpy()
            if (rows := _suffix_rows(ids, chunk.column("text").combine_chunks(), length, parts)) is not None:
                yield rows

    return run


def _subtree_repeats(rows: pa.Table) -> pa.RecordBatch:
    """Inner nodes at full depth of the subtrees below some phrases, as runs of suffixes."""
    phrases, ids, start, size = (rows.column(i).to_numpy() for i in range(4))
    names = np.zeros((int(size.sum()), 8), np.uint8)
    names[:, :NAME_BYTES] = np.frombuffer(b"".join(rows.column("path").to_pylist()), np.uint8).reshape(-1, NAME_BYTES)
    row = np.repeat(np.arange(len(ids)), size)
    again, _ = _repeated(mixed(phrases.view(np.uint64))[row] ^ mixed(names.view(np.uint64)[:, 0]))
    at, found = _runs(again, row)
    within = at - (np.cumsum(size) - size)[row[at]]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[at]]), pa.array(start[row[at]] + within), pa.array(found)], ["doc", "start", "suffixes"]
    )


def _word_nodes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Number of the node that each suffix reaches after ``depth`` words, equal only for equal words.

    ``codes`` has one number per distinct word.  A node at twice the depth is
    the pair of nodes that its two halves lead to, so that few levels suffice.
    """
    nodes, done = codes.astype(np.uint64), 1
    while done < depth:
        step = min(done, depth - done)
        pairs = (nodes[:-step] << np.uint64(32)) | nodes[step:]
        nodes, done = np.unique(pairs, return_inverse=True)[1].astype(np.uint64), done + step
    return nodes


def _word_rows(ids: np.ndarray, texts: pa.Array, spans: pa.Array, length: int, parts: dict[int, int]) -> pa.RecordBatch:
    """Like ``_suffix_rows``, but only for the suffixes in ``spans``, compared by their words and sent with them."""
    words = scan(texts)
    starts, sizes = _span_places(words.first, spans)
    n = len(words.starts)
    covered = np.flatnonzero(_within(starts, starts + sizes + length - 1, n))
    wanted = np.flatnonzero(_within(starts, starts + sizes, n)[covered])
    hashes = word_hashes(words)[covered]
    phrase = min(PHRASE_WORDS, length)
    phrases = _sliding_min(window_hashes(hashes, phrase), length - phrase + 1)[wanted]
    phrases = _split(phrases, window_hashes(hashes, length)[wanted], parts)
    again, stands = _repeated(_word_nodes(word_codes(words)[covered], length)[wanted])
    apart = wanted - np.arange(len(wanted))
    at, size = _runs(stands, phrases, apart)
    found, found_size = _runs(again, apart)
    data, ends = spaced(words, covered)
    data, upto = data.tobytes(), ends[wanted[at] + size + length - 2]
    since = np.append(0, ends)[wanted[at]]
    both = covered[wanted[np.concatenate([at, found])]]
    doc = np.searchsorted(words.first, both, "right") - 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([phrases[at], mixed(found.astype(np.uint64))]).view(np.int64)),
            pa.array(ids[doc]),
            pa.array(both - words.first[doc]),
            pa.array(np.concatenate([size, found_size])),
            pa.array([*(data[a:b] for a, b in zip(since.tolist(), upto.tolist())), *[None] * len(found)], pa.binary()),
        ],
        ["phrase", "doc", "start", "suffixes", "path"],
    )


def _word_paths(length: int, parts: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            chunk = chunk.combine_chunks()
            texts, spans = (chunk.column(c).combine_chunks() for c in ("text", "spans"))
            yield _word_rows(chunk.column("doc").to_numpy(), texts, spans, length, parts)

    return run


def _word_repeats(length: int):
    """Like ``_subtree_repeats``, on paths that are words."""

    def repeats(rows: pa.Table) -> pa.RecordBatch:
        ids, start, size = (rows.column(c).to_numpy() for c in ("doc", "start", "suffixes"))
        words = scan(rows.column("path").cast(pa.large_binary()).cast(pa.large_string()))
        row = np.repeat(np.arange(len(ids)), size)
        within = np.arange(len(row)) - (np.cumsum(size) - size)[row]
        again, _ = _repeated(_word_nodes(word_codes(words), length)[words.first[row] + within])
        at, found = _runs(again, row)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[row[at]]), pa.array(start[row[at]] + within[at]), pa.array(found)], ["doc", "start", "suffixes"]
        )

    return repeats


def _merge_subtrees(repeats: Callable[[pa.Table], pa.RecordBatch]):
    """Build subtrees from rows sorted by phrase, for as many whole phrases at a time as fit the limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            is_path = batch.column("path").is_valid()
            yield batch.filter(pc.invert(is_path)).select(["doc", "start", "suffixes"])
            held.append(batch.filter(is_path))
            size += pc.sum(held[-1].column("suffixes")).as_py() or 0
            if size >= SUBTREE_SUFFIXES:
                rows = pa.Table.from_batches(held)
                phrases = rows.column("phrase").to_numpy()
                whole = int(np.searchsorted(phrases, phrases[-1]))
                if whole:
                    yield repeats(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
                    size = pc.sum(rows.column("suffixes").slice(whole)).as_py()
        if size:
            yield repeats(pa.Table.from_batches(held))

    return run


def _spans_by_doc(paths: DataFrame, repeats: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    spans = paths.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(_merge_subtrees(repeats), _SPANS)
    return spans.groupBy("doc").agg(F.collect_set(F.struct("start", "suffixes")).alias("spans"))


def suffix_paths(docs: DataFrame, length: int, parts: dict[int, int]) -> DataFrame:
    """Paths of all suffixes by name; phrases in ``parts`` are split."""
    return docs.select("doc", "text").mapInArrow(_paths(length, parts), _PATHS)


def confirmed_spans(docs: DataFrame, length: int, parts: dict[int, int]) -> DataFrame:
    """Those sequences in the column ``spans`` of ``docs`` whose words occur again in a span, here or elsewhere."""
    return _spans_by_doc(docs.mapInArrow(_word_paths(length, parts), _PATHS), _word_repeats(length))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Where sequences of ``length`` words start that occur again anywhere in ``docs`` (columns doc and text).

    Returns one row per document with repeats: ``doc`` and ``spans``, an array
    of (start, suffixes): that many sequences start at the words from
    ``start`` on.
    """
    parts = _large_phrases(docs, length, SUBTREE_SUFFIXES)
    likely = _spans_by_doc(suffix_paths(docs, length, parts), _subtree_repeats)
    # All columns are kept, so that a later join of ``docs`` by doc can use the same shuffle.
    return confirmed_spans(docs.join(likely, "doc"), length, parts)


def _span_places(first: np.ndarray, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First word, counted over all texts, and size of every span of the texts."""
    per_text = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    flat = pc.list_flatten(spans)
    return np.repeat(first[:-1], per_text) + flat.field("start").to_numpy(), flat.field("suffixes").to_numpy()


def _within(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:-1] > 0


def _cut(texts: pa.Array, spans: pa.Array, length: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words that the spans cover, and each text's words and removed words."""
    words = scan(texts)
    starts, sizes = _span_places(words.first, spans)
    gone = np.flatnonzero(_within(starts, starts + sizes + length - 1, len(words.starts)))
    doc = np.repeat(np.arange(len(texts)), words.counts)
    upto = np.minimum(np.append(words.starts[1:], len(words.data)), words.bounds[doc + 1])
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[words.starts[gone]] += 1
    steps[upto[gone]] -= 1
    stays = np.cumsum(steps[:-1], dtype=np.int8) == 0
    stays[words.bounds[1:] - 1] = False
    sizes = np.add.reduceat(stays, words.bounds[:-1], dtype=np.int64)
    out = pa.Array.from_buffers(
        pa.large_string(),
        len(texts),
        [None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(words.data[stays])],
    )
    out = pc.if_else(texts.is_valid(), out, pa.scalar(None, pa.large_string())).cast(pa.string())
    return out, words.counts, np.bincount(doc[gone], minlength=len(texts))


def _cutter(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", CHUNK_BYTES):
                text, n_words, n_removed = _cut(part.column("text"), part.column("spans"), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), text, pa.array(n_words), pa.array(n_removed)],
                    ["rest", "text", "n_words", "n_removed"],
                )

    return run


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with every word cut out that lies in a repeated sequence of ``length`` words.

    A sequence counts as repeated if the same words also start anywhere else,
    in the same text too; all its occurrences go.  Repeats are judged on the
    texts as given.  Words that stay keep the white space after them.

    Returns ``rest`` (a struct of the other columns, whatever their names),
    ``text``, ``n_words`` and ``n_removed``.  Null texts stay null, texts of
    fewer than ``length`` words stay whole, and rows may repeat: a row is
    known by a 64-bit hash of all its columns, so equal rows are treated alike
    and each loses its text.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(rest.alias("rest"), "text").withColumn("doc", F.xxhash64("rest", "text"))
    joined = rows.join(repeated_spans(rows, length), "doc", "left").select("rest", "text", "spans")
    schema = joined.select("rest", "text").schema.add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(_cutter(length), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document before and after repeats of 35 words are removed, with a digest of what is kept."""
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), 35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("rest.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
