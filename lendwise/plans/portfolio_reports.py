"""Portfolio construction and the rule-label reports over it.

Row-level results (the portfolio itself, labelled rows, quarantine) use the
salted join in ``operators.portfolio``.  Counting reports are computed from
per-applicant counts instead, which gives the same numbers as counting the
joined rows while shuffling only reduced data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions.dates import utc_month
from lendwise.functions.rules import rule_risk_label, severity_label
from lendwise.operators import portfolio as pf
from lendwise.operators.joins import salted_join
from lendwise.plans.sql_parts import (
    LABELLED_PORTFOLIO_SQL,
    PORTFOLIO_SQL,
    SEVERITY_NAME_SQL,
    SEVERITY_SQL,
)
from lendwise.schemas import APPLICANT_COLUMNS, LOAN_COLUMNS, NUMERIC_FEATURES, PORTFOLIO_COLUMNS
from lendwise.session import job_folder
from lendwise.sources.tables import read_sources

KEY = "applicant_id"


def _sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_sources(spark, folder, "loan_applicants", "loan_details", "loan_history")


# ---------------------------------------------------------------------------
# Joins


def portfolio_join(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio: one row per matching applicant, loan and history triple."""
    return pf.build_portfolio(*_sources(spark, folder))


PORTFOLIO_JOIN_SQL = f"SELECT {', '.join(PORTFOLIO_COLUMNS)} FROM ({PORTFOLIO_SQL}) p"


def join_applicant_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Each loan beside each row of its applicant (inner join on applicant_id)."""
    applicants, loans = read_sources(spark, folder, "loan_applicants", "loan_details")
    return pf.join_applicant_loans(applicants, loans)


JOIN_APPLICANT_LOANS_SQL = (
    f"SELECT {', '.join(APPLICANT_COLUMNS + [c for c in LOAN_COLUMNS if c != KEY])} "
    "FROM loan_applicants JOIN loan_details USING (applicant_id)"
)


def portfolio_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows surviving both joins: the sum over keys of a x m x n."""
    keys = pf.portfolio_keys(*_sources(spark, folder))
    return keys.agg(
        F.coalesce(F.sum(F.col("a") * F.col("m") * F.col("n")), F.lit(0)).cast("long").alias("n")
    )


PORTFOLIO_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n FROM ({PORTFOLIO_SQL}) p"


# ---------------------------------------------------------------------------
# Rule label


def rule_risk_label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every portfolio row with its rule label and the three inputs of the rule."""
    portfolio = pf.build_portfolio(*_sources(spark, folder))
    return portfolio.select(
        "loan_id", KEY, "credit_score", "previous_defaults", "debt_to_income_ratio",
        rule_risk_label().alias("risk_label"),
    )


RULE_RISK_LABEL_SQL = (
    "SELECT loan_id, applicant_id, credit_score, previous_defaults, debt_to_income_ratio, risk_label "
    f"FROM ({LABELLED_PORTFOLIO_SQL}) l"
)


def rule_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rows per rule label, counted from per-applicant weights."""
    applicants, loans, history = _sources(spark, folder)
    weights = pf.label_weights(applicants, history)
    return (
        weights.join(pf.key_counts(loans, "m"), KEY)
        .groupBy("risk_label")
        .agg(F.sum(F.col("w") * F.col("m")).cast("long").alias("n"))
    )


RULE_RISK_DISTRIBUTION_SQL = (
    f"SELECT risk_label, CAST(count(*) AS BIGINT) AS n FROM ({LABELLED_PORTFOLIO_SQL}) l GROUP BY risk_label"
)


def report_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` labelled portfolio rows under a total order.

    Only loans that can be among the first ``n`` rows are expanded: the ``n``
    smallest loan ids with an applicant and a history row.  Each such loan
    yields at least one row, so the first ``n`` rows come from them.
    """
    applicants, loans, history = _sources(spark, folder)
    keys = pf.portfolio_keys(applicants, loans, history).select(KEY)
    # Only (loan_id, applicant_id) moves through the semi-join; the full rows
    # of the n winning loans are fetched afterwards by a broadcast of n ids.
    first_ids = (
        salted_join(loans.where(F.col(KEY).isNotNull()).select("loan_id", KEY), keys, KEY, "left_semi", ["loan_id"])
        .orderBy("loan_id")
        .limit(n)
        .select("loan_id")
    )
    first_loans = loans.join(F.broadcast(first_ids), "loan_id", "left_semi")
    # At most n applicants are involved, so their keys are broadcast (a bound
    # fixed by n) and only their applicant and history rows are joined.
    wanted = F.broadcast(first_loans.select(KEY).distinct())
    rows = (
        first_loans.join(applicants.join(wanted, KEY, "left_semi"), KEY)
        .join(history.join(wanted, KEY, "left_semi"), KEY)
        .select(*PORTFOLIO_COLUMNS)
    )
    columns = [
        "loan_id", "applicant_name", "age", "income", "credit_score", "loan_amount",
        "loan_purpose", "previous_defaults", "debt_to_income_ratio",
    ]
    labelled = rows.select(*columns, rule_risk_label().alias("risk_label"))
    order = [F.col(c).asc_nulls_first() for c in columns + ["risk_label"]]
    return labelled.orderBy(*order).limit(n)


REPORT_PREVIEW_SQL = (
    "SELECT loan_id, applicant_name, age, income, credit_score, loan_amount, loan_purpose, "
    "previous_defaults, debt_to_income_ratio, risk_label "
    f"FROM ({LABELLED_PORTFOLIO_SQL}) l ORDER BY loan_id, applicant_name NULLS FIRST, age NULLS FIRST, "
    "income NULLS FIRST, credit_score NULLS FIRST, loan_amount NULLS FIRST, loan_purpose NULLS FIRST, "
    "previous_defaults NULLS FIRST, debt_to_income_ratio NULLS FIRST, risk_label NULLS FIRST LIMIT 20"
)


def portfolio_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rows the model cannot use, with the first missing or NaN feature.

    All columns of the quarantined rows are written to a quarantine folder,
    and the listing is read back from it.
    """
    rows = pf.quarantined_rows(pf.build_portfolio(*_sources(spark, folder)))
    out = job_folder(spark, "quarantine", hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("loan_id", KEY, "reported_at", "reason")


_FIRST_MISSING_SQL = (
    "CASE "
    + " ".join(
        f"WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in ('interest_rate', 'debt_to_income_ratio') else ''} THEN '{c}'"
        for c in NUMERIC_FEATURES
    )
    + " END"
)
PORTFOLIO_QUARANTINE_SQL = (
    f"SELECT loan_id, applicant_id, reported_at, reason FROM (SELECT *, {_FIRST_MISSING_SQL} AS reason "
    f"FROM ({PORTFOLIO_SQL}) p) q WHERE reason IS NOT NULL"
)


# ---------------------------------------------------------------------------
# Portfolio gaps


def orphan_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with no portfolio row and the first reason why.

    Applicant and history keys are reduced to one presence row per key, so
    the loan book meets a single small table in one salted join.
    """
    applicants, loans, history = _sources(spark, folder)
    has_applicant = applicants.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.lit(True).alias("_a"))
    has_history = history.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.lit(True).alias("_h"))
    presence = has_applicant.join(has_history, KEY, "full_outer")
    flagged = salted_join(loans.select("loan_id", KEY), presence, KEY, how="left", spread_by=["loan_id"])
    reason = (
        F.when(F.col(KEY).isNull(), F.lit("null_applicant"))
        .when(F.col("_a").isNull(), F.lit("no_applicant"))
        .when(F.col("_h").isNull(), F.lit("no_history"))
    )
    return flagged.select("loan_id", KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


ORPHAN_LOANS_SQL = (
    "SELECT loan_id, applicant_id, CASE WHEN applicant_id IS NULL THEN 'null_applicant' "
    "WHEN NOT EXISTS (SELECT 1 FROM loan_applicants a WHERE a.applicant_id = d.applicant_id) THEN 'no_applicant' "
    "ELSE 'no_history' END AS reason FROM loan_details d "
    "WHERE applicant_id IS NULL "
    "OR NOT EXISTS (SELECT 1 FROM loan_applicants a WHERE a.applicant_id = d.applicant_id) "
    "OR NOT EXISTS (SELECT 1 FROM loan_history h WHERE h.applicant_id = d.applicant_id)"
)


def applicants_without_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants on file with no loan, with their number of applicant rows."""
    applicants, loans = read_sources(spark, folder, "loan_applicants", "loan_details")
    records = pf.key_counts(applicants, "records")
    borrowers = loans.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return records.join(borrowers, KEY, "left_anti")


APPLICANTS_WITHOUT_LOANS_SQL = (
    "SELECT applicant_id, CAST(count(*) AS BIGINT) AS records FROM loan_applicants a "
    "WHERE applicant_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM loan_details d WHERE d.applicant_id = a.applicant_id) GROUP BY applicant_id"
)


def join_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants whose repeated applicant or history rows multiply their loans."""
    keys = pf.portfolio_keys(*_sources(spark, folder))
    return keys.select(
        KEY,
        F.col("a").alias("applicant_rows"),
        F.col("m").alias("loans"),
        F.col("n").alias("history_rows"),
        (F.col("a") * F.col("m") * F.col("n")).alias("portfolio_rows"),
    ).where(F.col("portfolio_rows") > F.col("loans"))


JOIN_FANOUT_REPORT_SQL = (
    "WITH a AS (SELECT applicant_id, count(*) AS c FROM loan_applicants WHERE applicant_id IS NOT NULL GROUP BY 1), "
    "m AS (SELECT applicant_id, count(*) AS c FROM loan_details WHERE applicant_id IS NOT NULL GROUP BY 1), "
    "h AS (SELECT applicant_id, count(*) AS c FROM loan_history WHERE applicant_id IS NOT NULL GROUP BY 1) "
    "SELECT applicant_id, CAST(a.c AS BIGINT) AS applicant_rows, CAST(m.c AS BIGINT) AS loans, "
    "CAST(h.c AS BIGINT) AS history_rows, CAST(a.c * m.c * h.c AS BIGINT) AS portfolio_rows "
    "FROM a JOIN m USING (applicant_id) JOIN h USING (applicant_id) WHERE a.c * m.c * h.c > m.c"
)


# ---------------------------------------------------------------------------
# Worst label per applicant or loan


def applicant_level_risk(spark: SparkSession, folder: str) -> DataFrame:
    """One worst rule label per applicant, with loan count and total amount."""
    applicants, loans, history = _sources(spark, folder)
    worst = pf.worst_label_by_key(applicants, loans, history)
    per_key = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count("loan_id").alias("loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("long").alias("total_amount"),
    )
    return worst.join(per_key, KEY).select(
        KEY, severity_label("severity").alias("worst_label"), "loans", "total_amount"
    )


APPLICANT_LEVEL_RISK_SQL = (
    f"WITH l AS ({LABELLED_PORTFOLIO_SQL}), "
    f"w AS (SELECT applicant_id, max({SEVERITY_SQL}) AS s FROM l GROUP BY applicant_id), "
    "d AS (SELECT DISTINCT applicant_id, loan_id, loan_amount FROM l) "
    f"SELECT applicant_id, {SEVERITY_NAME_SQL.format('w.s')} AS worst_label, "
    "CAST(count(d.loan_id) AS BIGINT) AS loans, CAST(coalesce(sum(d.loan_amount), 0) AS BIGINT) AS total_amount "
    "FROM w JOIN d USING (applicant_id) GROUP BY applicant_id, w.s"
)


def applicants_by_state_and_worst_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct applicants per state and worst rule label."""
    applicants, loans, history = _sources(spark, folder)
    worst = pf.worst_label_by_key(applicants, loans, history)
    states = applicants.where(F.col(KEY).isNotNull()).select(KEY, "state").distinct()
    return (
        states.join(worst, KEY)
        .groupBy("state", severity_label("severity").alias("worst_label"))
        .agg(F.count(F.lit(1)).alias("applicants"))
    )


APPLICANTS_BY_STATE_AND_WORST_LABEL_SQL = (
    f"WITH l AS ({LABELLED_PORTFOLIO_SQL}), "
    f"w AS (SELECT applicant_id, max({SEVERITY_SQL}) AS s FROM l GROUP BY applicant_id), "
    "s AS (SELECT DISTINCT applicant_id, state FROM l) "
    f"SELECT state, {SEVERITY_NAME_SQL.format('w.s')} AS worst_label, CAST(count(DISTINCT applicant_id) AS BIGINT) AS applicants "
    "FROM s JOIN w USING (applicant_id) GROUP BY state, w.s"
)


def _loans_by_worst_label(applicants: DataFrame, loans: DataFrame, history: DataFrame, aggs: dict) -> DataFrame:
    """Per-applicant loan aggregates beside the applicant's worst label."""
    worst = pf.worst_label_by_key(applicants, loans, history)
    per_key = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*[v.alias(k) for k, v in aggs.items()])
    return per_key.join(worst, KEY)


def exposure_by_rule_band(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans and their amount per rule label, each loan at its worst label."""
    applicants, loans, history = _sources(spark, folder)
    per_key = _loans_by_worst_label(
        applicants, loans, history, {"loans": F.count("loan_id"), "amount": F.sum("loan_amount")}
    )
    return per_key.groupBy(severity_label("severity").alias("risk_label")).agg(
        F.sum("loans").cast("long").alias("loans"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
    )


EXPOSURE_BY_RULE_BAND_SQL = (
    f"WITH l AS ({LABELLED_PORTFOLIO_SQL}), "
    f"w AS (SELECT loan_id, any_value(loan_amount) AS loan_amount, max({SEVERITY_SQL}) AS s FROM l GROUP BY loan_id) "
    f"SELECT {SEVERITY_NAME_SQL.format('s')} AS risk_label, CAST(count(*) AS BIGINT) AS loans, "
    "CAST(coalesce(sum(loan_amount), 0) AS BIGINT) AS amount FROM w GROUP BY s"
)


def pricing_by_rule_band(spark: SparkSession, folder: str) -> DataFrame:
    """Interest-rate level and range per rule label, each loan at its worst label."""
    applicants, loans, history = _sources(spark, folder)
    rate = F.col("interest_rate")
    priced = F.when(rate.isNotNull() & ~F.isnan(rate), rate)
    per_key = _loans_by_worst_label(
        applicants,
        loans,
        history,
        {
            "loans": F.count("loan_id"),
            "priced": F.count(priced),
            "rate_sum": F.sum(priced),
            "min_rate": F.min(priced),
            "max_rate": F.max(priced),
        },
    )
    return per_key.groupBy(severity_label("severity").alias("risk_label")).agg(
        F.sum("loans").cast("long").alias("loans"),
        F.sum("priced").cast("long").alias("priced"),
        (F.sum("rate_sum") / F.sum("priced")).alias("avg_rate"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    )


PRICING_BY_RULE_BAND_SQL = (
    f"WITH l AS ({LABELLED_PORTFOLIO_SQL}), "
    f"w AS (SELECT loan_id, any_value(interest_rate) AS r, max({SEVERITY_SQL}) AS s FROM l GROUP BY loan_id) "
    f"SELECT {SEVERITY_NAME_SQL.format('s')} AS risk_label, CAST(count(*) AS BIGINT) AS loans, "
    "CAST(count(r) FILTER (WHERE NOT isnan(r)) AS BIGINT) AS priced, "
    "avg(r) FILTER (WHERE NOT isnan(r)) AS avg_rate, min(r) FILTER (WHERE NOT isnan(r)) AS min_rate, "
    "max(r) FILTER (WHERE NOT isnan(r)) AS max_rate FROM w GROUP BY s"
)


def top_high_risk_loans_by_state(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per state, the ``k`` largest distinct loans labelled HIGH by the rule.

    All of an applicant's loans fall in the same states, so each applicant's
    own top ``k`` loans are enough; that per-applicant limit runs before the
    shuffle (a partial window limit), which keeps the pooled account small.
    """
    applicants, loans, history = _sources(spark, folder)
    high_keys = pf.labelled_history(history).where(F.col("risk_label") == "HIGH").select(KEY).distinct()
    states = applicants.where(F.col(KEY).isNotNull()).select(KEY, "state").distinct().join(high_keys, KEY)
    by_amount = [F.col("loan_amount").desc(), F.col("loan_id").asc()]
    per_key = (
        loans.where(F.col(KEY).isNotNull() & F.col("loan_amount").isNotNull())
        .select("loan_id", KEY, "loan_amount")
        .withColumn("_r", F.row_number().over(Window.partitionBy(KEY).orderBy(*by_amount)))
        .where(F.col("_r") <= k)
        .drop("_r")
    )
    ranked = per_key.join(states, KEY).withColumn(
        "rank", F.row_number().over(Window.partitionBy("state").orderBy(*by_amount))
    )
    return ranked.where(F.col("rank") <= k).select(
        "state", F.col("rank").cast("int").alias("rank"), "loan_id", KEY, "loan_amount"
    )


TOP_HIGH_RISK_LOANS_BY_STATE_SQL = (
    f"WITH q AS (SELECT DISTINCT state, loan_id, applicant_id, loan_amount FROM ({LABELLED_PORTFOLIO_SQL}) l "
    "WHERE risk_label = 'HIGH' AND loan_amount IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY loan_amount DESC, loan_id) AS rank FROM q) "
    "SELECT state, CAST(rank AS INTEGER) AS rank, loan_id, applicant_id, loan_amount FROM r WHERE rank <= 5"
)


def top_borrowers_by_loan_count(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` applicants with the most loans, and their total borrowed amount."""
    (loans,) = read_sources(spark, folder, "loan_details")
    per_key = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("long").alias("total_amount"),
    )
    top = per_key.orderBy(F.col("loans").desc(), F.col(KEY).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("loans").desc(), F.col(KEY).asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), KEY, "loans", "total_amount")


TOP_BORROWERS_BY_LOAN_COUNT_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, applicant_id) AS INTEGER) AS rank, applicant_id, "
    "CAST(count(*) AS BIGINT) AS loans, CAST(coalesce(sum(loan_amount), 0) AS BIGINT) AS total_amount "
    "FROM loan_details WHERE applicant_id IS NOT NULL GROUP BY applicant_id "
    "ORDER BY loans DESC, applicant_id LIMIT 10"
)


# ---------------------------------------------------------------------------
# Multi-dimensional counts


def risk_rollup_state_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per rule label by state and purpose, with state and grand subtotals.

    Built from per-applicant counts: (applicant rows per state) x (loans per
    purpose) x (history rows per label) for each applicant, summed.
    """
    applicants, loans, history = _sources(spark, folder)
    states = pf.key_counts(applicants, "a", "state")
    purposes = pf.key_counts(loans, "m", "loan_purpose")
    labels = pf.labelled_history(history).groupBy(KEY, "risk_label").agg(F.count(F.lit(1)).alias("h"))
    cells = (
        states.join(purposes, KEY)
        .join(labels, KEY)
        .select("state", "loan_purpose", "risk_label", (F.col("a") * F.col("m") * F.col("h")).alias("rows"))
    )
    rolled = cells.rollup("risk_label", "state", "loan_purpose").agg(
        F.sum("rows").cast("long").alias("n"),
        F.grouping("risk_label").alias("_gl"),
        F.grouping("state").alias("_gs"),
        F.grouping("loan_purpose").alias("_gp"),
    )
    level = F.when(F.col("_gp") == 0, 2).when(F.col("_gs") == 0, 1).otherwise(0)
    return rolled.where(F.col("_gl") == 0).select(
        level.cast("int").alias("level"), "state", "loan_purpose", "risk_label", "n"
    )


RISK_ROLLUP_STATE_PURPOSE_SQL = (
    f"WITH l AS ({LABELLED_PORTFOLIO_SQL}) "
    "SELECT CAST(2 AS INTEGER) AS level, state, loan_purpose, risk_label, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY state, loan_purpose, risk_label "
    "UNION ALL SELECT CAST(1 AS INTEGER), state, NULL, risk_label, CAST(count(*) AS BIGINT) FROM l GROUP BY state, risk_label "
    "UNION ALL SELECT CAST(0 AS INTEGER), NULL, NULL, risk_label, CAST(count(*) AS BIGINT) FROM l GROUP BY risk_label"
)


def monthly_rule_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio rows per calendar month of application (UTC) and rule label."""
    applicants, loans, history = _sources(spark, folder)
    months = pf.key_counts(loans.withColumn("month", utc_month("applied_at")), "m", "month")
    weights = pf.label_weights(applicants, history)
    return (
        months.join(weights, KEY)
        .groupBy("month", "risk_label")
        .agg(F.sum(F.col("m") * F.col("w")).cast("long").alias("n"))
    )


MONTHLY_RULE_RISK_TREND_SQL = (
    "SELECT CAST(date_trunc('month', timezone('UTC', applied_at)) AS DATE) AS month, risk_label, "
    f"CAST(count(*) AS BIGINT) AS n FROM ({LABELLED_PORTFOLIO_SQL}) l GROUP BY 1, 2"
)
