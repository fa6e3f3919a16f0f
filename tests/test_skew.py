"""The salted join keeps a key that holds a third of all rows off a single task."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.operators.joins import hot_keys, salted_join


def _skewed(spark, rows=30_000):
    # Made-up loans: key 0 holds a third of them, the rest spread over 5,000 keys.
    loans = spark.range(rows).select(
        F.col("id").alias("loan_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 5000 + 1).alias("applicant_id"),
    )
    people = spark.range(5001).select(F.col("id").alias("applicant_id"), (F.col("id") * 7).alias("score"))
    return loans, people


def test_hot_key_is_found_and_split(spark):
    loans, _ = _skewed(spark)
    hot = {r["applicant_id"]: r["_salts"] for r in hot_keys(loans, "applicant_id", 8).collect()}
    assert list(hot) == [0]
    assert hot[0] >= 2


def test_salted_join_is_exact_and_balanced(spark):
    loans, people = _skewed(spark)
    previous = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(loans, people, "applicant_id", spread_by=["loan_id"])
        plain = loans.join(people, "applicant_id")
        assert joined.count() == plain.count() == 30_000
        assert joined.exceptAll(plain.select(*joined.columns)).count() == 0
        per_task = joined.where(F.col("applicant_id") == 0).groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) >= 2
        assert max(r["count"] for r in per_task) < 10_000 * 0.75
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def test_salted_outer_semi_and_anti_joins_match_plain_joins(spark):
    loans, people = _skewed(spark)
    # Made-up gaps: drop every seventh person and add loans with null keys.
    people = people.where(F.col("applicant_id") % 7 != 3)
    loans = loans.unionByName(spark.range(10).select((F.col("id") + 10**6).alias("loan_id"), F.lit(None).cast("long").alias("applicant_id")))
    for how in ("left", "left_semi", "left_anti"):
        salted = salted_join(loans, people, "applicant_id", how=how, spread_by=["loan_id"], min_rows=1000)
        plain = loans.join(people, "applicant_id", how)
        assert salted.count() == plain.count(), how
        assert salted.exceptAll(plain.select(*salted.columns)).count() == 0, how
