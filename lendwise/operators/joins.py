"""Equi-joins that stay balanced when one key holds a large share of rows.

A plain shuffle join sends every row of a key to one task, so an account
holding a third of all loans becomes one straggler task (or one executor
running out of memory).  ``salted_join`` finds such hot keys with a cheap
per-key count (partial aggregation happens before the shuffle), spreads the
large side's rows of each hot key over several salt values, and copies the
other side's rows of that key once per salt value.  Every pair of matching
rows still meets exactly once, so no row is lost or added.

The hot-key table is broadcast.  Its size is bounded: a key is hot only when
it holds more than 1/P of the large side's rows (P = shuffle partitions), so
at most P keys can be hot, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from lendwise.session import shuffle_partitions

SALT = "_salt"
_SALTS = "_salts"


def hot_keys(
    large: DataFrame,
    key: str,
    partitions: int,
    min_rows: int | None = None,
    max_salts: int | None = None,
) -> DataFrame:
    """Keys of ``large`` holding more than 1/``partitions`` of its rows.

    Returns ``key`` and ``_salts``, the number of slices the key's rows are
    spread over: about the key's row count divided by an average partition's
    row count, at most ``max_salts`` (default ``partitions``).  ``min_rows``
    replaces the share test with a fixed row threshold.
    """
    max_salts = max_salts or partitions
    counts = large.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if min_rows is not None:
        per_task = F.lit(max(1, int(min_rows)))
    else:
        total = counts.select(F.sum("_n")).scalar()
        per_task = F.greatest(F.lit(1), F.ceil(total / F.lit(partitions)))
    return counts.where(F.col("_n") > per_task).select(
        key,
        F.least(F.lit(max_salts), F.greatest(F.lit(2), F.ceil(F.col("_n") / per_task))).cast("int").alias(_SALTS),
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    min_rows: int | None = None,
    max_salts: int | None = None,
    condition: Column | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Equi-join on ``key`` that splits the hot keys of ``large``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``: every
    join type that keeps each ``large`` row on its own, so slicing the
    ``large`` side cannot change the result.

    ``spread_by`` names the columns hashed to pick a row's slice (default:
    every column of ``large``); a unique column spreads repeated rows too.
    The result has ``key`` once, then the other columns of ``large`` and of
    ``small``.  Null keys match nothing; where the join keeps their rows, they
    are spread as well.  ``condition`` is a further test on a pair of rows, over
    columns that only one side has.  ``strategy`` is a join hint such as "merge",
    for a ``small`` whose number of rows cannot be told from the size of its files.
    """
    partitions = shuffle_partitions(large.sparkSession)
    hot = F.broadcast(hot_keys(large, key, partitions, min_rows, max_salts))
    spread: list[Column] = [F.col(c) for c in (spread_by or large.columns)]

    slices = F.when(F.col(key).isNull(), F.lit(partitions)).otherwise(F.col(_SALTS))
    large_salted = large.join(hot, key, "left").withColumn(
        SALT, F.when(slices.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread), slices).cast("int"))
    ).drop(_SALTS)
    small_salted = small.join(hot, key, "left").withColumn(
        SALT,
        F.explode(
            F.when(F.col(_SALTS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_SALTS) - 1)
            )
        ),
    ).drop(_SALTS)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    if strategy:
        small_salted = small_salted.hint(strategy)
    if condition is None:
        return large_salted.join(small_salted, [key, SALT], how).drop(SALT)
    renamed = small_salted.withColumnsRenamed({key: "_small_key", SALT: "_small_salt"})
    pairs = (F.col(key) == F.col("_small_key")) & (F.col(SALT) == F.col("_small_salt")) & condition
    return large_salted.join(renamed, pairs, how).drop(SALT, "_small_key", "_small_salt")
