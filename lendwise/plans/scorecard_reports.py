"""Points-scorecard reports over application forms.

Every form gets monthly_emi, dti_ratio and ltv_ratio (exact half-even
rounding), six factor points, a total, a band and a derived default flag;
see ``functions.scorecard``.  The reports below group those per band, region,
lender, purpose and grade.  All of them are single-pass column expressions
followed by one (partially aggregated) group-by, so they stay within
whole-stage code generation and shuffle only per-group partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lendwise.functions.ratios import percent_half_even
from lendwise.functions.scorecard import ratio_columns, with_points, with_scorecard
from lendwise.functions.text import canonical_text
from lendwise.plans.sql_parts import half_even_sql
from lendwise.schemas import SCORED_FORM_COLUMNS
from lendwise.sources.tables import read_table

def read_forms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_applications")


def scored_forms(spark: SparkSession, folder: str) -> DataFrame:
    return with_scorecard(read_forms(spark, folder))


# ---------------------------------------------------------------------------
# Plain SQL for the scorecard.

_EMI_CENTS = half_even_sql("100 * loan_amount", "loan_tenure_months")
_SCORED_FORMS_BASE = (
    f"SELECT *, CAST({_EMI_CENTS} AS DOUBLE) / 100 AS monthly_emi, "
    f"CAST({half_even_sql(f'1200 * {_EMI_CENTS}', 'annual_income')} AS DOUBLE) / 10000 AS dti_ratio, "
    f"CAST({half_even_sql('10000 * loan_amount', '3 * annual_income')} AS DOUBLE) / 10000 AS ltv_ratio "
    "FROM loan_applications"
)
_POINTS = (
    "CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score < 550 THEN 3 WHEN credit_score < 650 THEN 2 "
    "WHEN credit_score < 750 THEN 1 ELSE 0 END AS credit_points, "
    "CASE WHEN dti_ratio IS NULL THEN NULL WHEN dti_ratio > 0.5 THEN 3 WHEN dti_ratio > 0.35 THEN 2 "
    "WHEN dti_ratio > 0.20 THEN 1 ELSE 0 END AS dti_points, "
    "CASE WHEN missed_payments IS NULL THEN NULL WHEN missed_payments > 6 THEN 3 WHEN missed_payments > 2 THEN 2 "
    "WHEN missed_payments > 0 THEN 1 ELSE 0 END AS missed_payment_points, "
    "CASE WHEN existing_loans IS NULL THEN NULL WHEN existing_loans > 3 THEN 2 ELSE 0 END AS existing_loan_points, "
    "CASE WHEN employment_years IS NULL THEN NULL WHEN employment_years < 1 THEN 2 ELSE 0 END AS employment_points, "
    "CASE WHEN ltv_ratio IS NULL THEN NULL WHEN ltv_ratio > 1.5 THEN 2 ELSE 0 END AS ltv_points"
)
POINTED_FORMS_SQL = f"SELECT *, {_POINTS} FROM ({_SCORED_FORMS_BASE}) r"
_TOTALLED = (
    "SELECT *, CAST(credit_points + dti_points + missed_payment_points + existing_loan_points + employment_points "
    f"+ ltv_points AS INTEGER) AS risk_score FROM ({POINTED_FORMS_SQL}) p"
)
_BANDED = (
    "SELECT *, CASE WHEN risk_score >= 8 THEN 'HIGH' WHEN risk_score >= 4 THEN 'MEDIUM' "
    f"WHEN risk_score IS NOT NULL THEN 'LOW' END AS risk_label FROM ({_TOTALLED}) t"
)
#: Every form with ratios, points, total, band and default flag.
SCORED_FORMS_SQL = (
    "SELECT *, CAST(CASE WHEN risk_label IS NULL THEN NULL WHEN risk_label = 'HIGH' THEN 1 ELSE 0 END AS INTEGER) "
    f"AS default_flag FROM ({_BANDED}) b"
)
_CANONICAL = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"


def _pct_sql(part: str, whole: str, places: int) -> str:
    scale = 10**places
    return f"CAST({half_even_sql(f'{100 * scale} * ({part})', whole)} AS DOUBLE) / {scale}"


# ---------------------------------------------------------------------------
# Queries


def application_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly instalment, debt-to-income and loan-to-income ratio of every form."""
    return read_forms(spark, folder).select("applicant_id", *[c.alias(n) for n, c in ratio_columns().items()])


APPLICATION_RATIOS_SQL = f"SELECT applicant_id, monthly_emi, dti_ratio, ltv_ratio FROM ({_SCORED_FORMS_BASE}) r"


def scorecard_points(spark: SparkSession, folder: str) -> DataFrame:
    """The six factor points of every form."""
    return with_points(read_forms(spark, folder)).select(
        "applicant_id", "credit_points", "dti_points", "missed_payment_points",
        "existing_loan_points", "employment_points", "ltv_points",
    )


SCORECARD_POINTS_SQL = (
    "SELECT applicant_id, CAST(credit_points AS INTEGER) AS credit_points, CAST(dti_points AS INTEGER) AS dti_points, "
    "CAST(missed_payment_points AS INTEGER) AS missed_payment_points, "
    "CAST(existing_loan_points AS INTEGER) AS existing_loan_points, "
    "CAST(employment_points AS INTEGER) AS employment_points, CAST(ltv_points AS INTEGER) AS ltv_points "
    f"FROM ({POINTED_FORMS_SQL}) p"
)


def band_counts(scored: DataFrame) -> DataFrame:
    """Forms per non-null band, most frequent first (ties by band name).

    There are at most three bands, so the counted rows are sorted in one
    partition, without the sampling pass of a distributed sort.
    """
    return (
        scored.where(F.col("risk_label").isNotNull())
        .groupBy("risk_label")
        .agg(F.count(F.lit(1)).alias("n"))
        .coalesce(1)
        .orderBy(F.col("n").desc(), F.col("risk_label").asc())
    )


def scorecard_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Forms per scorecard band, most frequent first."""
    return band_counts(scored_forms(spark, folder))


SCORECARD_DISTRIBUTION_SQL = (
    f"SELECT risk_label, CAST(count(*) AS BIGINT) AS n FROM ({SCORED_FORMS_SQL}) s "
    "WHERE risk_label IS NOT NULL GROUP BY risk_label ORDER BY n DESC, risk_label"
)


def default_rate_of(scored: DataFrame) -> DataFrame:
    """scored, defaults and default_rate_pct (1 decimal, half to even) over forms."""
    scored_n = F.count("default_flag")
    defaults = F.coalesce(F.sum("default_flag"), F.lit(0)).cast("long")
    return scored.agg(scored_n.alias("scored"), defaults.alias("defaults")).withColumn(
        "default_rate_pct", percent_half_even(F.col("defaults"), F.col("scored"), 1)
    )


def default_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of scored forms in band HIGH, as a percentage to one decimal."""
    return default_rate_of(scored_forms(spark, folder))


DEFAULT_RATE_SQL = (
    "SELECT CAST(count(default_flag) AS BIGINT) AS scored, CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS defaults, "
    f"{_pct_sql('coalesce(sum(default_flag), 0)', 'count(default_flag)', 1)} AS default_rate_pct "
    f"FROM ({SCORED_FORMS_SQL}) s"
)


def scorecard_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Forms per region (state trimmed and upper-cased) and band."""
    scored = scored_forms(spark, folder)
    return scored.groupBy(canonical_text("state").alias("region"), "risk_label").agg(F.count(F.lit(1)).alias("n"))


SCORECARD_BY_STATE_SQL = (
    f"SELECT {_CANONICAL.format('state')} AS region, risk_label, CAST(count(*) AS BIGINT) AS n "
    f"FROM ({SCORED_FORMS_SQL}) s GROUP BY 1, 2"
)


def scorecard_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Per lender: scored forms, HIGH-band forms and the default rate."""
    scored = scored_forms(spark, folder)
    high = F.count(F.when(F.col("risk_label") == "HIGH", 1))
    return (
        scored.groupBy("bank")
        .agg(F.count("risk_label").alias("scored"), high.alias("high"))
        .withColumn("default_rate_pct", percent_half_even(F.col("high"), F.col("scored"), 1))
    )


_HIGH_COUNT = "count(*) FILTER (WHERE risk_label = 'HIGH')"
SCORECARD_BY_BANK_SQL = (
    "SELECT bank, CAST(count(risk_label) AS BIGINT) AS scored, "
    "CAST(count(*) FILTER (WHERE risk_label = 'HIGH') AS BIGINT) AS high, "
    f"{_pct_sql(_HIGH_COUNT, 'count(risk_label)', 1)} AS default_rate_pct "
    f"FROM ({SCORED_FORMS_SQL}) s GROUP BY bank"
)


def default_rate_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per loan purpose, spellings differing in case or outer spaces merged."""
    scored = scored_forms(spark, folder)
    return (
        scored.groupBy(canonical_text("loan_purpose").alias("purpose"))
        .agg(
            F.count("default_flag").alias("scored"),
            F.coalesce(F.sum("default_flag"), F.lit(0)).cast("long").alias("defaults"),
        )
        .withColumn("default_rate_pct", percent_half_even(F.col("defaults"), F.col("scored"), 1))
    )


DEFAULT_RATE_BY_PURPOSE_SQL = (
    f"SELECT {_CANONICAL.format('loan_purpose')} AS purpose, CAST(count(default_flag) AS BIGINT) AS scored, "
    "CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS defaults, "
    f"{_pct_sql('coalesce(sum(default_flag), 0)', 'count(default_flag)', 1)} AS default_rate_pct "
    f"FROM ({SCORED_FORMS_SQL}) s GROUP BY 1"
)


def risk_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Forms at each scorecard total, null totals in their own row."""
    return scored_forms(spark, folder).groupBy("risk_score").agg(F.count(F.lit(1)).alias("n"))


RISK_SCORE_HISTOGRAM_SQL = (
    f"SELECT risk_score, CAST(count(*) AS BIGINT) AS n FROM ({SCORED_FORMS_SQL}) s GROUP BY risk_score"
)


def loan_grade_vs_band(spark: SparkSession, folder: str) -> DataFrame:
    """Forms per lender-assigned grade and scorecard band."""
    return scored_forms(spark, folder).groupBy("loan_grade", "risk_label").agg(F.count(F.lit(1)).alias("n"))


LOAN_GRADE_VS_BAND_SQL = (
    f"SELECT loan_grade, risk_label, CAST(count(*) AS BIGINT) AS n FROM ({SCORED_FORMS_SQL}) s GROUP BY 1, 2"
)


def top_dti_applications(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` distinct forms with the highest debt-to-income ratio.

    Forms equal in applicant_id are copies, so distinct forms are distinct
    projected rows.  The global ``orderBy().limit()`` keeps ``k`` rows per
    partition before a single small merge.
    """
    ratios = ratio_columns()
    forms = read_forms(spark, folder).select(
        "applicant_id", ratios["dti_ratio"].alias("dti_ratio"), ratios["monthly_emi"].alias("monthly_emi"),
        "annual_income",
    )
    order = [F.col("dti_ratio").desc(), F.col("applicant_id").asc()]
    top = forms.where(F.col("dti_ratio").isNotNull()).distinct().orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "applicant_id", "dti_ratio", "monthly_emi", "annual_income",
    )


TOP_DTI_APPLICATIONS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY dti_ratio DESC, applicant_id) AS INTEGER) AS rank, "
    "applicant_id, dti_ratio, monthly_emi, annual_income FROM "
    f"(SELECT DISTINCT * FROM ({_SCORED_FORMS_BASE}) r WHERE dti_ratio IS NOT NULL) d "
    "ORDER BY dti_ratio DESC, applicant_id LIMIT 100"
)


def duplicate_application_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Forms submitted more than once: copies and first and last submission time."""
    return (
        read_forms(spark, folder)
        .groupBy("applicant_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .where(F.col("copies") > 1)
    )


DUPLICATE_APPLICATION_FORMS_SQL = (
    "SELECT applicant_id, CAST(count(*) AS BIGINT) AS copies, min(submitted_at) AS first_submitted_at, "
    "max(submitted_at) AS last_submitted_at FROM loan_applications GROUP BY applicant_id HAVING count(*) > 1"
)


def scorecard_exposure_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Requested amount and average instalment per region and band, over distinct forms."""
    scored = with_scorecard(read_forms(spark, folder).distinct())
    return scored.groupBy(canonical_text("state").alias("region"), "risk_label").agg(
        F.count(F.lit(1)).alias("forms"),
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("long").alias("amount"),
        F.avg("monthly_emi").alias("avg_emi"),
    )


SCORECARD_EXPOSURE_BY_REGION_SQL = (
    f"WITH s AS ({SCORED_FORMS_SQL.replace('FROM loan_applications', 'FROM (SELECT DISTINCT * FROM loan_applications) u')}) "
    f"SELECT {_CANONICAL.format('state')} AS region, risk_label, CAST(count(*) AS BIGINT) AS forms, "
    "CAST(coalesce(sum(loan_amount), 0) AS BIGINT) AS amount, avg(monthly_emi) AS avg_emi FROM s GROUP BY 1, 2"
)

#: The 23-column scored table.
SCORED_FORM_TABLE_SQL = f"SELECT {', '.join(SCORED_FORM_COLUMNS)} FROM ({SCORED_FORMS_SQL}) s"
