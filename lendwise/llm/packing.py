"""Order-preserving packing of token streams into training sequences.

The texts of a task are one stream of tokens, each text closed by an end
token.  Sequences are consecutive windows of the stream, so that texts stay in
order.  Where to cut is found by dynamic programming over text and sentence
ends: a plan's cost is its padding plus a penalty for every text that a cut
divides.  As padding depends on a window's two ends separately, the best start
for each end is the head of a monotone queue, and the search takes linear time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.words import Words, chunks, scan, word_hashes
from lendwise.sources.tables import read_table

LENGTH = 4096
END_TOKEN = 2

#: Cost of a cut at a sentence end and elsewhere inside a text, in tokens of padding.
SENTENCE_CUT = 4
OTHER_CUT = 64

#: In longer sentences, cuts are tried every so many tokens.
STEP = 256

#: Bytes of text that are tokenised and packed together.
CHUNK_BYTES = 4_000_000

#: Words whose ids a Python process remembers.
MOST_WORDS = 500_000

_MARK = "<|endoftext|>"
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


def _word_ids(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many each has.

    Words are encoded many at a time with a special token after each; the few
    that hold that token's text themselves are encoded alone.
    """
    mark = tokenizer.token_to_id(_MARK)
    own = [i for i, w in enumerate(words) if _MARK in w]
    plain = ["" if _MARK in w else w for w in words] if own else words
    joined = [_MARK.join(plain[i : i + 4096]) + _MARK for i in range(0, len(plain), 4096)]
    ids = np.concatenate([np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
    marks = np.flatnonzero(ids == mark)
    counts = np.diff(marks, prepend=-1) - 1
    ids = np.delete(ids, marks)
    if own:
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in own:
            parts[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
        ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
    return ids, counts


class WordTable:
    """Ids of the words met so far, by the words' hashes.

    Most words of a text have been met before.  The table starts anew when it
    holds more than ``MOST_WORDS``.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        """Encode those of the words at ``at`` that are new; ``hashes`` are theirs, each once."""
        if len(self.hashes) > MOST_WORDS:
            self._clear()
        near = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = self.hashes[near] != hashes if len(self.hashes) else np.ones(len(hashes), bool)
        if not new.any():
            return
        data, at = words.data.tobytes(), at[new]
        spelled = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
        ids, counts = _word_ids(self.tokenizer, spelled)
        every = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(every, kind="stable")
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.hashes, self.ids = every[order], np.concatenate([self.ids, ids])

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each word's ids start, and how many it has."""
        at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.counts[at]


@lru_cache(maxsize=1)
def word_table(tokenizer_json: str) -> WordTable:
    """One table per Python process, for all its tasks."""
    return WordTable(tokenizer_json)


def token_stream(table: WordTable, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts with their end tokens, where each text ends, and where sentences end.

    The tokenizer drops white space and never joins across it, so each
    distinct word is encoded by itself.
    """
    words = scan(texts)
    codes, distinct = pd.factorize(word_hashes(words))
    at = np.zeros(len(distinct), np.int64)
    at[codes[::-1]] = np.arange(len(codes))[::-1]
    table.add(words, distinct, at)
    starts, counts = table.of(distinct)
    ids = np.append(table.ids, np.uint32(END_TOKEN))
    starts, counts = np.append(starts, len(table.ids)), np.append(counts, 1)
    stream = np.insert(codes, words.first[1:], len(distinct))
    sizes = counts[stream]
    ends = np.cumsum(sizes)
    tokens = ids[np.repeat(starts[stream] - ends + sizes, sizes) + np.arange(ends[-1])]
    closes = np.isin(words.data[words.ends - 1], _SENTENCE_ENDS) if len(words.ends) else np.zeros(0, bool)
    is_end = np.insert(closes, words.first[1:], False)
    return tokens, ends[stream == len(distinct)], ends[is_end]


def window_cuts(text_ends: np.ndarray, sentence_ends: np.ndarray, length: int = LENGTH) -> list[int]:
    """Ends of the sequences with the least padding plus penalties; the last of ``text_ends`` ends the stream.

    A sequence whose length is a power of two needs no padding.  What is left
    at the end of the stream is therefore cut into such lengths where that
    costs less than to fill it up.
    """
    penalty = {int(p): SENTENCE_CUT for p in sentence_ends}
    penalty |= dict.fromkeys(text_ends.tolist(), 0)
    places = np.array(sorted(penalty | {0: 0}))
    for i in np.flatnonzero(np.diff(places) > STEP):
        penalty |= dict.fromkeys(range(int(places[i]) + STEP, int(places[i + 1]), STEP), OTHER_CUT)
    places = [0, *sorted(penalty)]
    # Cost up to a place plus the place itself, so that a window's padding is left to its end.
    best, came, queue = [0] * len(places), [0] * len(places), deque([0])
    for j in range(1, len(places)):
        end = places[j]
        while end - places[queue[0]] > length:
            queue.popleft()
        came[j] = queue[0]
        value = best[queue[0]] + length + penalty[end]
        best[j] = value
        while queue and best[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    cuts.reverse()
    last = cuts[-2] if len(cuts) > 1 else 0
    rest = cuts[-1] - last
    if rest.bit_count() > 1 and (rest.bit_count() - 1) * OTHER_CUT < length - rest:
        cuts.pop()
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                last += 1 << bit
                cuts.append(last)
    return cuts


def _packer(tokenizer_json, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_json.value)
        sequence = TaskContext.get().partitionId() << 33
        for chunk in chunks(batches, "text", CHUNK_BYTES):
            tokens, text_ends, sentence_ends = token_stream(table, chunk.column("text").combine_chunks())
            ends = np.array(window_cuts(text_ends, sentence_ends, length))
            cuts = np.union1d(text_ends, ends)
            begins = np.append(0, cuts[:-1])
            doc, own = np.searchsorted(text_ends, begins, "right"), np.searchsorted(ends, begins, "right")
            doc_begins, own_begins = np.append(0, text_ends[:-1]), np.append(0, ends[:-1])
            offsets = pa.py_buffer(np.append(0, cuts * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id").combine_chunks().take(pa.array(doc)),
                    pa.array(begins - doc_begins[doc]),
                    pa.array(cuts - begins),
                    pa.Array.from_buffers(pa.binary(), len(cuts), [None, offsets, pa.py_buffer(tokens)]),
                    pa.array((text_ends - doc_begins)[doc]),
                    pa.array(sequence + own),
                    pa.array(begins - own_begins[own]),
                ],
                ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(ends)

    return run


def packed(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, a long, and ``text``) into sequences of at most ``length`` tokens.

    Returns one row per piece of a text: ``doc_id``, ``start`` (tokens of the
    text before it), ``length``, ``tokens`` (little-endian unsigned 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Null and empty texts are a single end token.  Rows are packed in the order
    and grouping that they are stored in, without a shuffle; the tokenizer's
    file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _packer(tokenizer_json, length),
        "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(read_table(spark, folder, "documents"), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
