"""Sources mixed to target weights by Pareto order sampling.

Each source gets a target in words.  A document's expected number of copies
is its own weight times a factor that lets its source come to the target; what
documents at the most copies cannot take goes to the others of the source.  Its
whole copies are certain.  The rest is an inclusion
probability p, and the documents are ranked by the odds of a random number u
over the odds of p.  The lowest ranks are taken until the words that the
certain copies leave open are filled; the last document fills up in part.

The ranks are never sorted as a whole: words are summed per source and narrow
range of ranks, the range in which a source fills up is found from those sums,
and only the documents of that range are put in order.  What remains is one
row per source, which tells for every document by itself what is taken of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.llm.staging import staged
from lendwise.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Words to take in all, as a share of the words there are, and the most copies of one document.
TOTAL_SHARE = 1.5
MOST_COPIES = 2

#: Ranges that a source's ranks are counted in.
RANGES = 4096

#: Ranges of weights that differ by a factor of e.
WEIGHT_STEPS = 1000

#: Seed of the random numbers, which depend on the document alone.
SEED = 20


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Target words of each source from a table of ``source`` and ``source_size``.

    Targets are in proportion to the weights, but stop at ``MOST_COPIES``
    times the source's size; what that leaves over goes to the other sources
    by weight until none is above.  A source is full if its limit over its
    weight is low, so the full ones come first in the order of that ratio.
    One row per source is sorted here, never one per document.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    limit = MOST_COPIES * F.col("source_size")
    ranked = sizes.withColumn("weight", weight).withColumn("ratio", limit / F.col("weight"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    # The first source that is not full sets the level for all that are not.
    shared = F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(everything)
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.coalesce(shared * F.col("weight"), limit)).cast("double").alias("target")
    )


def text_size(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def length_weight(size: Column) -> Column:
    """Weight of a document by its words: short texts say little, so up to 1,000 words it grows from 0.5 to 1.5."""
    return 0.5 + F.least(size, F.lit(1000)) / 1000.0


def _expected(weight: Column) -> Column:
    """Copies of a document that the mix expects, from the plan of its source."""
    return F.coalesce(F.least(F.lit(float(MOST_COPIES)), F.col("factor") * weight), F.lit(0.0))


def _by_weight(sizes: DataFrame) -> DataFrame:
    """Words per source and narrow range of weights (``step``; null for weight 0)."""
    step = F.round(F.ln("weight") * WEIGHT_STEPS).alias("step")
    return sizes.groupBy("source", step).agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * F.col("weight")).alias("weighted")
    )


def _factors(by_weight: DataFrame, targets: DataFrame) -> DataFrame:
    """The ``factor`` of each source that, times the weights, fills its target.

    If the documents of the k highest ranges of weights are at the most
    copies, the others need a certain factor to fill the rest of the target.
    Of these factors, one for each k, the largest is the wanted one: a smaller
    k lets documents count for more than the most copies, a larger one gives
    some more than their weight asks for.
    """
    most = float(MOST_COPIES)
    heaviest = Window.partitionBy("source").orderBy(F.desc_nulls_last("step"))
    heavier = F.coalesce(F.sum("size").over(heaviest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weighted").over(heaviest.rowsBetween(0, Window.unboundedFollowing))
    ranges = by_weight.select("source", heavier.alias("heavier"), others.alias("others"))
    needed = F.try_divide(F.col("target") - most * F.col("heavier"), F.col("others"))
    whole = F.col("target") >= most * F.col("source_size")
    joined = ranges.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    return joined.groupBy("source", "source_size", "target").agg(F.max(F.when(whole, 1e300).otherwise(needed)).alias("factor"))


def _rank(doc_id: Column, expected: Column) -> Column:
    """Pareto rank between 0 and 1, null for documents whose copies are all certain."""
    p = expected - F.floor(expected)
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), doc_id), 11).cast("double") + 0.5) / float(2**53)
    # Odds of u over odds of p, as q / (1 + q).
    return F.when(p > 0, u * (1 - p) / (u * (1 - p) + p * (1 - u)))


def mixing_plan(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """What to take of each source, from ``doc_id``, ``source``, ``size`` and ``weight`` of every document.

    Weights are 0 or more.  Returns one row per source: ``source``,
    ``source_size``, ``target``, ``factor``, and the rank up to which documents
    are taken once more (``last_rank``) with the share taken at that rank
    itself (``last_share``).
    """
    by_weight = staged(_by_weight(sizes), "weights")
    targets = source_targets(by_weight.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share)
    plan = staged(_factors(by_weight, staged(targets, "targets")), "factors")
    ranked = _with_plan(sizes, plan).select(
        "source",
        "size",
        "target",
        (F.floor("expected") * F.col("size")).alias("certain"),
        "rank",
        F.coalesce(F.floor(F.col("rank") * RANGES), F.lit(-1)).alias("range"),
    )
    ranges = ranked.groupBy("source", "range", "target").agg(F.sum("size").alias("size"), F.sum("certain").alias("certain"))
    of_source = Window.partitionBy("source")
    upto = F.sum(F.when(F.col("range") >= 0, F.col("size")).otherwise(0)).over(of_source.orderBy("range"))
    filling = (
        ranges.withColumn("upto", upto)
        .withColumn("open", F.col("target") - F.sum("certain").over(of_source))
        .where("range >= 0 AND open > 0 AND upto >= open AND upto - size < open")
        .groupBy(F.col("source").alias("s"), F.col("range").alias("r"))
        .agg(F.min(F.col("open") - F.col("upto") + F.col("size")).alias("open"))
    )
    in_order = Window.partitionBy("s").orderBy("rank")
    last = (
        ranked.join(staged(filling, "filling"), F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .groupBy("s", "rank", "open")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(in_order))
        .where("upto >= open AND upto - size < open")
        .groupBy("s")
        .agg(F.min("rank").alias("last_rank"), F.min((F.col("open") - F.col("upto")) / F.col("size") + 1).alias("last_share"))
    )
    return staged(plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "plan")


def _of_source(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with its source's plan."""
    plan = plan.withColumnRenamed("source", "s")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")


def _with_plan(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document with its source's plan, its expected copies and its rank."""
    joined = _of_source(sizes, plan).withColumn("expected", _expected(F.col("weight")))
    return joined.withColumn("rank", _rank(F.col("doc_id"), F.col("expected")))


def with_shares(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``sizes`` with the plan's columns and ``share``, the copies to take of each document, whole and in part.

    Sources that need more than all their documents offer are taken whole.
    Documents that share a doc_id, or have none, share one random number and
    are taken alike.
    """
    below = F.col("rank") < F.coalesce("last_rank", F.when(F.col("target") > 0, 2.0).otherwise(0.0))
    more = F.when(below, 1.0).when(F.col("rank") == F.col("last_rank"), F.col("last_share")).otherwise(0.0)
    return _with_plan(sizes, plan).withColumn("share", F.floor("expected") + more)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sizes = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"))
    sizes = staged(sizes.withColumn("weight", length_weight(F.col("size"))), "sizes")
    return with_shares(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", F.round(F.col("share") * F.col("size")).cast("long").alias("taken")
    )
