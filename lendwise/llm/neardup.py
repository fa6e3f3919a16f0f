"""Groups of near-duplicate texts by circulant MinHash and exact comparison.

1. A text becomes its set of word shingles.  One permutation (the shingle
   hash) scatters the set, a second one, shifted circularly by one more place
   for each coordinate, gives all coordinates of the signature.
2. Texts with equal sets form a class; only its first text goes on.
3. Signatures are cut into bands.  Texts that share a band are candidates.
   Each is tied to the band's first text, not to every other, and connected
   ties form candidate groups.
4. Inside a group the full sets are compared.  A group beyond one task's memory
   is either a chain of texts that hardly resemble each other, and then only
   texts that share a band are compared, or it is dealt into blocks, and each
   pair of blocks is compared in a task of its own.  What sends fewer texts is
   chosen; both find every link between candidates.  Only links that join two
   parts of a group are passed on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.components import components
from lendwise.llm.staging import staged
from lendwise.llm.words import mixed, scan, text_slices, window_hashes, word_hashes
from lendwise.sources.tables import read_table

#: Signature coordinates, and the share of links at the threshold that banding may miss.
COORDINATES = 150
MISSED = 1e-4

#: Shingles of a block of a candidate group; two blocks are compared in one task.
BLOCK_SHINGLES = 4_000_000

#: Bytes of text scanned together.
SLICE_BYTES = 2_000_000

_PLACES = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def band_rows(percent: int) -> int:
    """Most coordinates per band that still miss at most ``MISSED`` of the links at the threshold."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (COORDINATES // rows)
    return max([1, *(r for r in range(1, COORDINATES + 1) if missed(r) <= MISSED)])


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than ``size`` words is one shingle."""
    words = scan(texts, lower=True)
    hashes = word_hashes(words)
    shingles = window_hashes(hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        out.append(np.unique(shingles[a : b - size + 1]) if b - a >= size else window_hashes(hashes[a:b], b - a))
    return out


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of the shifted second permutation over the scattered set, for each shift."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 2048):
        x = scattered[at : at + 2048] + _PLACES
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash per text and band."""
    bands = COORDINATES // rows
    parts = signatures[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return out.view(np.int64)


def _sign(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                sets = _sets(part.column("text"), size)
                names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                signatures = {}
                for name, shingles in zip(names, sets):
                    if name not in signatures:
                        signatures[name] = _signature(shingles)
                bands = _bands(np.array([signatures[name] for name in names]), rows)
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                    ],
                    ["doc_id", "n_shingles", "name", "bands"],
                )

    return run


def _group_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the linked texts of one group, found by search from text to text.

    Set distance is a metric, so texts whose distances to the first text
    differ by more than the allowed distance are not compared.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    sizes = np.array([len(s) for s in sets])
    marked = np.zeros(max(c.max() for c in codes) + 1, bool)
    allowed = 1 - percent / 100 + 1e-9
    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue, far = [first], np.zeros(len(sets))
        while queue and len(left):
            x = queue.pop()
            near = left if x == first else left[np.abs(far[left] - far[x]) <= allowed]
            if not len(near):
                continue
            marked[codes[x]] = True
            starts = np.cumsum(sizes[near]) - sizes[near]
            common = np.add.reduceat(marked[np.concatenate([codes[i] for i in near])], starts, dtype=np.int64)
            marked[codes[x]] = False
            union = sizes[near] + sizes[x] - common
            if x == first:
                far[near] = 1 - common / union
            hit = near[100 * common >= percent * union]
            links += [(ids[i], ids[x]) for i in hit]
            queue += hit.tolist()
            left = left[~np.isin(left, hit)]
    return links


def _compare(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets, found = None, [], [], []
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                keys = zip(*(part.column(c).to_pylist() for c in ("group", "low", "high")))
                for k, i, s in zip(keys, part.column("doc_id").to_pylist(), _sets(part.column("text"), size)):
                    if k != key:
                        found += _group_links(ids, sets, percent) if len(ids) > 1 else []
                        key, ids, sets = k, [], []
                    ids.append(i)
                    sets.append(s)
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], _LINKS)
                found = []
        found = _group_links(ids, sets, percent) if len(ids) > 1 else []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], _LINKS)

    return run


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _by_band(groups: DataFrame, large: DataFrame, buckets: DataFrame) -> DataFrame:
    """Large groups that are cheaper to compare band by band: their texts with the bucket and its number of blocks.

    Buckets that hold the same texts are compared once.
    """
    inside = staged(
        groups.join(large.select("component"), "component").withColumnRenamed("node", "doc_id").join(buckets, "doc_id"), "buckets"
    )
    members = F.bit_xor(F.xxhash64("doc_id")).alias("members")
    parts = (
        inside.groupBy("component", "bucket")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), members)
        .where("n > 1")
        .groupBy("component", "n", "size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK_SHINGLES))
    )
    sent = parts.groupBy("component").agg(F.sum(F.col("size") * F.col("blocks")).alias("sent"))
    cheaper = sent.join(large, "component").where(F.col("sent") < F.col("size") * F.col("blocks")).select("component")
    chosen = parts.join(cheaper, "component").select("component", "bucket", "blocks")
    return staged(inside.join(chosen, ["component", "bucket"]).select("doc_id", "component", "bucket", "blocks"), "by-band")


def _candidate_blocks(classes: DataFrame) -> DataFrame:
    """Each candidate text with the pairs of blocks (group, low, high) that it is compared in."""
    buckets = classes.where("bands IS NOT NULL").select("doc_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    ties = buckets.join(shared, "bucket").select(F.col("doc_id").alias("a"), "b")
    sizes = classes.where("bands IS NOT NULL").select(F.col("doc_id").alias("node"), "n_shingles")
    groups = staged(components(ties).join(sizes, "node"), "candidates")
    blocks = groups.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    blocks = staged(blocks.withColumn("blocks", F.ceil(F.col("size") / BLOCK_SHINGLES)), "blocks")
    by_band = _by_band(groups, blocks.where("blocks > 1"), buckets)
    whole = blocks.join(by_band.select("component").distinct(), "component", "left_anti")
    rows = (
        groups.join(whole, "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("group"), "blocks")
        .union(by_band.select("doc_id", F.xxhash64("component", "bucket"), "blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return rows.select("doc_id", "group", own.alias("own"), other.alias("other")).select(
        "doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` whose shingle sets overlap by at least ``percent`` of their union.

    Words are compared with A-Z in lower case.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the least doc_id that links lead to) and
    ``kept`` (whether that is the row's own).  Null, empty and blank texts have
    an empty set and are linked with nothing.  Rows that share a doc_id count
    as linked; a row without doc_id forms no link and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(
        texts.mapInArrow(
            _sign(shingle_words, band_rows(percent)), "doc_id long, n_shingles long, name binary, bands array<long>"
        ),
        "signatures",
    )
    first = signed.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first"))
    classes = staged(
        signed.join(first, "name").select(
            "doc_id", "n_shingles", "first", F.when(F.col("doc_id") == F.col("first"), F.col("bands")).alias("bands")
        ),
        "classes",
    )
    compared = (
        # The texts' side is dealt out unsorted, whatever the candidates' number.
        texts.join(_candidate_blocks(classes).hint("shuffle_hash"), "doc_id")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high")
        .mapInArrow(_compare(shingle_words, percent), "a long, b long")
    )
    linked = components(compared).withColumnRenamed("node", "first")
    grouped = classes.join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 percent overlap."""
    return near_duplicates(read_table(spark, folder, "documents"), 3, 85)
