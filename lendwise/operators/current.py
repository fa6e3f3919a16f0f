"""The current record of each key, where a table holds several."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def current_records(df: DataFrame, key: str, dated: str, record: str, conflicting: str) -> DataFrame:
    """One row per non-null ``key``: its row with the latest ``dated`` as a struct, and whether others contradict it.

    Rows equal in every column count as one (null equals null, NaN equals NaN).
    If differing rows share the latest time, ``conflicting`` is true.  The
    smallest and the largest row of that time are enough to tell, so each task
    keeps two rows per key before the shuffle.
    """
    others = F.struct(*[F.col(c) for c in df.columns if c != key])
    newest_first = F.struct((-F.unix_micros(dated)).alias("age"), others.alias("row"))
    newest_last = F.struct(F.unix_micros(dated).alias("time"), others.alias("row"))
    found = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(newest_first)["row"].alias("least"), F.max(newest_last)["row"].alias("most")
    )
    return found.select(key, F.col("most").alias(record), (~F.col("least").eqNullSafe(F.col("most"))).alias(conflicting))
