"""Approximate distinct counts and quantiles over the portfolio and loan book.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna sketch
behind ``percentile_approx`` are mergeable: each task summarises its rows in
a small fixed-size sketch before the shuffle, so a group holding a third of
all rows costs the same as any other and nothing is gathered in one task.
With ``accuracy`` 10,000 a returned quantile's rank is within 0.0001 x N of
the requested one, and it is always a value present in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.operators import portfolio as pf
from lendwise.operators.joins import salted_join
from lendwise.sources.tables import read_sources

KEY = "applicant_id"
ACCURACY = 10_000


def _sources(spark: SparkSession, folder: str):
    return read_sources(spark, folder, "loan_applicants", "loan_details", "loan_history")


def narrow_portfolio(applicants: DataFrame, loans: DataFrame, history: DataFrame, *columns: str) -> DataFrame:
    """Portfolio rows (repeats multiplying) carrying only ``columns`` plus the rule label.

    Only the needed columns are read, and the loan side contributes its key
    alone, so the salted join moves as little data as the result allows.
    """
    labelled = pf.labelled_history(history)
    app_cols = [c for c in columns if c in applicants.columns and c != KEY]
    his_cols = [c for c in columns if c in labelled.columns and c != KEY]
    profiles = salted_join(applicants.select(KEY, *app_cols), labelled.select(KEY, *his_cols), KEY)
    return salted_join(loans.select("loan_id", KEY), profiles, KEY, spread_by=["loan_id"])


def approx_distinct_applicants_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct applicants per rule label (relative standard error 1%)."""
    applicants, loans, history = _sources(spark, folder)
    present = pf.key_counts(applicants, "a").join(pf.key_counts(loans, "m"), KEY).select(KEY)
    labelled = pf.labelled_history(history).join(present, KEY, "left_semi")
    return labelled.groupBy("risk_label").agg(F.approx_count_distinct(KEY, 0.01).alias("applicants"))



def approx_income_quantiles_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate income quartiles of portfolio rows per rule label."""
    rows = narrow_portfolio(*_sources(spark, folder), "income", "risk_label")
    q = F.percentile_approx("income", [0.25, 0.5, 0.75], ACCURACY)
    return rows.groupBy("risk_label").agg(q.alias("_q")).select(
        "risk_label", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
    )


def approx_credit_score_percentiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile credit score of portfolio rows per state."""
    rows = narrow_portfolio(*_sources(spark, folder), "state", "credit_score")
    q = F.percentile_approx("credit_score", [0.1, 0.5, 0.9], ACCURACY)
    return rows.groupBy("state").agg(q.alias("_q")).select(
        "state", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))]
    )


def approx_loan_amount_quantiles_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Loan count and approximate median and 90th percentile amount per purpose."""
    (loans,) = read_sources(spark, folder, "loan_details")
    q = F.percentile_approx("loan_amount", [0.5, 0.9], ACCURACY)
    return loans.groupBy("loan_purpose").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q")).select(
        "loan_purpose", "loans", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )
