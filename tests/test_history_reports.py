"""Reports over time and across risk definitions against their plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import history_reports as q
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (q.history_as_of_application, q.HISTORY_AS_OF_APPLICATION_SQL),
    (q.risk_migration_matrix, q.RISK_MIGRATION_MATRIX_SQL),
    (q.scorecard_vs_rule_agreement, q.SCORECARD_VS_RULE_AGREEMENT_SQL),
    (q.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, query, sql, scale):
    folder = f"{tables_root}/{scale}"
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_sql(duck(folder), sql))


def test_summary_counts_every_late_record(spark, tables_root):
    late = q.late_arrival_report(spark, f"{tables_root}/sf0.01")
    rows = {r["source"]: r for r in q.late_arrival_summary(late).collect()}
    assert sum(r["late_records"] for r in rows.values()) == late.count()
    assert max(r["largest"] for r in rows.values()) == late.agg(F.max("late_seconds")).first()[0]


def test_records_and_arrivals_are_not_broadcast(spark):
    """Ids are short in files and long in memory, so neither side may be collected."""
    times = spark.range(1_000).select(F.col("id").cast("string").alias("record_id"), F.timestamp_seconds("id").alias("at"))
    records, arrivals = (times.withColumnRenamed("at", name) for name in ("dated_at", "arrived_at"))
    arrived = q.arrived_records(records, arrivals)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (arrived, q.late_records(arrived, "made_up"))]
    assert "BroadcastHashJoin" not in plans[0]
    assert all("LeftOuter" in line or "[day#" in line for line in plans[1].splitlines() if "BroadcastHashJoin" in line)
