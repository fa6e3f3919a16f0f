"""Exact quantiles of many columns at once, from counts per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lendwise.session import shuffle_partitions


def quantile_limits(counts: DataFrame, parts: int, store: str) -> DataFrame:
    """For k from 1 to ``parts`` - 1, the smallest value with at least k / parts of its feature's rows at or below it.

    ``counts`` has ``feature``, ``value`` and ``n``, each pair of feature and
    value once.  Returns ``feature`` and ``limits``, in ascending order; a
    feature without rows is left out.

    The values are dealt into sorted ranges, which are written to ``store``.
    The ranges' sums tell which rank each range starts at, so that every range
    finds the limits inside it by itself and no task orders a whole feature.
    """
    spark = counts.sparkSession
    ranged = counts.where("n > 0").repartitionByRange(shuffle_partitions(spark), "feature", "value")
    ranged.withColumn("range", F.spark_partition_id()).write.parquet(store)
    stored = spark.read.parquet(store)

    feature = Window.partitionBy("feature")
    before = feature.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("feature", "range").agg(F.sum("n").alias("held")).select(
        "feature", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"), F.sum("held").over(feature).alias("total")
    )
    inside = Window.partitionBy("feature", "range").orderBy("value")
    ranked = stored.join(F.broadcast(starts), ["feature", "range"]).withColumn("upto", F.col("start") + F.sum("n").over(inside))
    # A value is limit k if k / parts of the rows are reached with it, but not before it.
    reached = F.sequence(F.lit(1), F.lit(parts - 1))
    limits = F.filter(reached, lambda k: (F.col("upto") * parts >= k * F.col("total")) & ((F.col("upto") - F.col("n")) * parts < k * F.col("total")))
    found = ranked.select("feature", "value", F.explode(limits).alias("k"))
    return found.groupBy("feature").agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "value"))), lambda x: x["value"]).alias("limits"))
