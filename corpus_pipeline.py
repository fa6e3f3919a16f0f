"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.llm.mixing import MOST_COPIES, length_weight, mixing_plan, text_size, with_shares
from lendwise.llm.neardup import near_duplicates
from lendwise.llm.packing import packed
from lendwise.llm.quality import document_measures, judged_documents
from lendwise.llm.staging import staged
from lendwise.llm.substrings import without_repeats

#: Words of the sequences that are removed where they occur more than once.
REPEATED_WORDS = 35


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the document rules or their host's verdict reject."""
    return judged_documents(document_measures(docs)).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least doc_id.

    Rows with equal doc_id and text are one document, stored repeatedly, and
    one of them stays.  Different texts may share a doc_id or have none; they
    are grouped by their texts like all others.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    repeated = staged(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated")
    once = keyed.join(repeated, "_key", "left_anti")
    rows = once.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    groups = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text"))
    place = F.struct(F.isnull("doc_id"), "doc_id", "_key")
    first = (
        groups.select(F.col("doc_id").alias("_key"), "component_id")
        .join(rows.select("_key", "doc_id"), "_key")
        .groupBy("component_id")
        .agg(F.min(place)["_key"].alias("_key"))
    )
    return rows.join(staged(first.select("_key"), "first"), "_key", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long word sequences that occur more than once; every document stays, some with less text."""
    cut = without_repeats(docs, REPEATED_WORDS)
    kept = {c: F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns}
    if "n_chars" in kept:
        kept["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(kept["n_chars"])
    return cut.select(*[column.alias(c) for c, column in kept.items()])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target; a part of a document is rounded.

    All first copies come before all second ones, so that a training sequence
    does not hold the same text twice.
    """
    sizes = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"))
    plan = mixing_plan(staged(sizes.withColumn("weight", length_weight(F.col("size"))), "sizes"))
    weight = length_weight(text_size(F.col("text"))).alias("weight")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", weight)
    copies = with_shares(rows, plan).select("row", F.floor(F.col("share") + 0.5).alias("copies"))
    rounds = [copies.where(F.col("copies") > i).select("row.*") for i in range(MOST_COPIES)]
    return reduce(DataFrame.unionAll, rounds)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of one length, as pieces of documents."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
