"""Portfolio queries against their plain-SQL statements, on every row of the test tables."""

from __future__ import annotations

import pytest

from lendwise.plans import portfolio_reports as q
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (q.portfolio_join, q.PORTFOLIO_JOIN_SQL),
    (q.join_applicant_loans, q.JOIN_APPLICANT_LOANS_SQL),
    (q.portfolio_row_count, q.PORTFOLIO_ROW_COUNT_SQL),
    (q.rule_risk_label_rows, q.RULE_RISK_LABEL_SQL),
    (q.rule_risk_distribution, q.RULE_RISK_DISTRIBUTION_SQL),
    (q.report_preview, q.REPORT_PREVIEW_SQL),
    (q.orphan_loans, q.ORPHAN_LOANS_SQL),
    (q.applicants_without_loans, q.APPLICANTS_WITHOUT_LOANS_SQL),
    (q.join_fanout_report, q.JOIN_FANOUT_REPORT_SQL),
    (q.applicant_level_risk, q.APPLICANT_LEVEL_RISK_SQL),
    (q.applicants_by_state_and_worst_label, q.APPLICANTS_BY_STATE_AND_WORST_LABEL_SQL),
    (q.exposure_by_rule_band, q.EXPOSURE_BY_RULE_BAND_SQL),
    (q.pricing_by_rule_band, q.PRICING_BY_RULE_BAND_SQL),
    (q.top_high_risk_loans_by_state, q.TOP_HIGH_RISK_LOANS_BY_STATE_SQL),
    (q.top_borrowers_by_loan_count, q.TOP_BORROWERS_BY_LOAN_COUNT_SQL),
    (q.risk_rollup_state_purpose, q.RISK_ROLLUP_STATE_PURPOSE_SQL),
    (q.monthly_rule_risk_trend, q.MONTHLY_RULE_RISK_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, query, sql, scale):
    folder = f"{tables_root}/{scale}"
    got = rows_of_spark(query(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert_same_rows(got, want)


def test_salted_plan_matches_sql_when_hot_keys_split(spark, tables_root):
    """With broadcasts off and a low hot-key threshold the pooled account is sliced; rows stay exact."""
    from pyspark.sql import functions as F

    from lendwise.operators import portfolio as pf
    from lendwise.operators.joins import hot_keys
    from lendwise.sources.tables import read_sources

    folder = f"{tables_root}/odd"
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        applicants, loans, history = read_sources(spark, folder, "loan_applicants", "loan_details", "loan_history")
        hot = hot_keys(loans, "applicant_id", 8, min_rows=100).collect()
        assert hot and all(r["_salts"] >= 2 for r in hot)
        portfolio = pf.build_portfolio(applicants, loans, history, min_rows=100)
        plan = portfolio._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        got = rows_of_spark(portfolio)
        want = rows_of_sql(duck(folder), q.PORTFOLIO_JOIN_SQL)
        assert_same_rows(got, want)
        sliced = portfolio.where(F.col("applicant_id") == hot[0]["applicant_id"]).count()
        assert sliced == sum(1 for r in want if r[0] == hot[0]["applicant_id"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scans_read_only_needed_columns(spark, tables_root):
    import re

    df = q.rule_risk_label_rows(spark, f"{tables_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    read = {c.split(":")[0] for s in schemas for c in s.split(",")}
    assert {"applicant_id", "loan_id", "credit_score", "previous_defaults", "debt_to_income_ratio"} <= read
    assert not read & {"applicant_name", "income", "state", "loan_amount", "interest_rate", "on_time_payments"}


def test_top_k_limits_rows_before_each_shuffle(spark, tables_root):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = q.top_high_risk_loans_by_state(spark, f"{tables_root}/sf0.01")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert len(partial) == 2
