"""A toxicity score from a sparse linear model of hashed word combinations.

Features are words and their beginnings, word pairs and pairs with one word
between them, each present or not, hashed into 2^20 places.  Logistic regression is trained by
FTRL-proximal: every coordinate has a learning rate of its own, and the L1
penalty keeps most weights at zero, so that the model stays small enough to be
sent to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.words import Words, mixed, scan, text_slices, word_hashes
from lendwise.sources.tables import read_table

BITS = 20

#: Most labelled texts that the model is trained on.  Where there are more, those with the least hashed doc_id are taken.
MOST_EXAMPLES = 20_000

PASSES = 3

#: Bytes of the word beginnings that count as words of their own, so that inflected forms share a weight.
STEMS = (4, 5, 6)

#: Learning rate, its smoothing, and the penalties on the weights' size and square.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 1.0, 0.1

#: Score from which a text is called toxic.
TOXIC = 0.7

SLICE_BYTES = 2_000_000

_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?()[]{}<>\"'*#%$&|_-", np.uint8))


def _without_punctuation(words: Words) -> Words:
    """The words without the punctuation at their ends; a word of nothing else becomes empty."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for edge, step, offset in ((ends, -1, -1), (starts, 1, 0)):
        at = np.arange(len(edge))
        while len(at := at[(starts[at] < ends[at])]) and len(at := at[_PUNCTUATION[words.data[edge[at] + offset]]]):
            edge[at] += step
    return Words(words.data, starts, ends, words.first, words.bounds)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature places found in the texts, and the text that each was found in."""
    words = _without_punctuation(scan(texts, lower=True))
    hashes = word_hashes(words)
    doc = np.repeat(np.arange(len(texts)), words.counts)
    places, docs = [hashes], [doc]
    for length in STEMS:
        stems = Words(words.data, words.starts, np.minimum(words.ends, words.starts + length), words.first, words.bounds)
        places.append(mixed(word_hashes(stems) + np.uint64(length)))
        docs.append(doc)
    for gap in (1, 2):
        inside = doc[gap:] == doc[:-gap]
        places.append(mixed(hashes[:-gap] * np.uint64(2 * gap + 1) + hashes[gap:])[inside])
        docs.append(doc[gap:][inside])
    return (np.concatenate(places) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(docs)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights that the summed gradients stand for."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def train(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights by FTRL-proximal from (distinct places, label) of each text; the last weight is the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    for _ in range(PASSES):
        for places, label in examples:
            places = np.append(places, 1 << BITS)
            zi, ni = z[places], n[places]
            w = _weights(zi, ni)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = ni + gradient**2
            z[places] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / ALPHA * w
            n[places] = grown
    return _weights(z, n)


def _train_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            places, docs = features(part.column("text"))
            order = np.argsort(docs, kind="stable")
            by_doc = np.split(places[order], np.cumsum(np.bincount(docs, minlength=part.num_rows))[:-1])
            examples += zip(map(np.unique, by_doc), part.column("toxic").to_pylist())
    weights = train(examples)
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["place", "weight"])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Non-zero weights (``place``, ``weight``) learned from the texts of ``docs`` that ``labels`` marks 0 or 1.

    At most ``MOST_EXAMPLES`` labelled texts are used, by one task, in the
    order of their hashed doc_id, so that a rerun gives the same model.
    """
    order = F.xxhash64("doc_id")
    sample = labels.where("toxic IN (0, 1)").select("doc_id", "toxic", order.alias("order")).orderBy("order").limit(MOST_EXAMPLES)
    # The sample is bounded, so it goes to the texts and not the texts to it.
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = examples.select("order", "text", "toxic").repartition(1).sortWithinPartitions("order", "toxic", "text")
    return rows.mapInArrow(_train_rows, "place long, weight double")


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS) + 1)
        weights[model.value[0]] = model.value[1]
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                places, docs = features(part.column("text"))
                used = weights[places] != 0
                pairs = np.unique((docs[used] << (BITS + 1)) + places[used])
                sums = np.bincount(pairs >> (BITS + 1), weights[pairs & ((1 << (BITS + 1)) - 1)], minlength=part.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -35, 35)))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], ["row", "score"])

    return run


def scored(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Toxicity of each text of ``docs`` between 0 and 1, from its words alone.

    Returns ``row``, a struct of the other columns whatever their names, and
    ``score``.  Null and empty texts get the score of a text without any known
    feature.  The model has at most 2^20 weights and is sent to every task.
    """
    weights = model.toPandas()
    sent = docs.sparkSession.sparkContext.broadcast((weights["place"].to_numpy(), weights["weight"].to_numpy()))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    return rows.mapInArrow(_scorer(sent), rows.select("row").schema.add("score", "double"))


def in_held_out_third(doc_id: Column) -> Column:
    """Whether a document's label is kept from training; a row without doc_id has none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~in_held_out_third(F.col("doc_id")))
    return scored(docs, toxicity_model(docs, labels)).select(
        "row.doc_id",
        in_held_out_third(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
