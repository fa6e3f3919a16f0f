"""Words of Arrow text columns as numpy arrays.

A word is a longest run of characters other than space and the controls tab
to carriage return.  All texts of a batch are scanned at once: the functions
return positions into one byte buffer, so that no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Keeps the first n of eight little-endian bytes.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)

#: Words longer than this are hashed one by one.
_LONG_WORD = 256

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts.  Word i is ``data[starts[i]:ends[i]]``.

    The words of text t are those from ``first[t]`` up to ``first[t + 1]``;
    its bytes go from ``bounds[t]`` to ``bounds[t + 1]`` and end with an added
    space, so that every word is followed by a space of its own text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def scan(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; a null text has none.  ``lower`` turns A-Z into a-z first."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, space)
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), empty, empty, np.zeros(1, np.int64), np.zeros(1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = _LOWER[data]
    is_space = _SPACE[data]
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    if not is_space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    bounds = offsets - offsets[0]
    return Words(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every batch."""
    lengths = words.ends - words.starts
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    out = mixed((eight[words.starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _STEP)
    rest, at = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(rest):
        more = eight[words.starts[rest] + at] & _FIRST_BYTES[np.minimum(lengths[rest] - at, 8)]
        out[rest] = mixed(out[rest] * _STEP + more)
        at += 8
        rest = rest[lengths[rest] > at]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = words.data[words.starts[i] : words.ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return out


def word_codes(words: Words) -> np.ndarray:
    """A number for each word, the same for equal words of this batch only."""
    data = words.data[~_SPACE[words.data]]
    ends = np.cumsum(words.ends - words.starts, dtype=np.int64)
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)]
    found = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False)


def spaced(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen words in a row, each followed by one space, and where each ends, its space included."""
    starts, ends = words.starts[chosen], words.ends[chosen] + 1
    steps = np.zeros(len(words.data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    data = words.data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
    return np.where(_SPACE[data], np.uint8(0x20), data), np.cumsum(ends - starts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values, in O(log size) passes.

    Windows are taken over the whole array; the caller leaves out those that
    cross from one text into the next.  There are none of size zero.
    """
    if not 0 < size <= len(hashes):
        return np.zeros(0, np.uint64)
    total, done, block, length, left = None, 0, hashes, 1, size
    while left:
        if left & 1:
            part = block[done : done + len(hashes) - size + 1]
            total = part if total is None else mixed(total * _STEP + part)
            done += length
        left >>= 1
        if left:
            block = mixed(block[:-length] * _STEP + block[length:])
            length *= 2
    return mixed(total + np.uint64(size))


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``max_bytes``; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.Table]:
    """Put the batches' rows together until their texts reach about ``max_bytes``; no row is left out."""
    held, size = [], 0
    for batch in batches:
        for part in text_slices(batch, column, max_bytes):
            more = part.column(column).nbytes
            if held and size + more > max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += more
    if held:
        yield pa.Table.from_batches(held)
