"""Reports that follow credit reports through time, and compare risk definitions.

An applicant's reports are put in order once per applicant; loans then meet
them in salted joins, as one pooled account can hold a large share of all loans.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lendwise.functions.rules import rule_risk_label, severity_label
from lendwise.functions.scorecard import with_scorecard
from lendwise.operators import portfolio as pf
from lendwise.operators.joins import salted_join
from lendwise.plans.scorecard_reports import SCORED_FORM_TABLE_SQL
from lendwise.plans.sql_parts import LABELLED_PORTFOLIO_SQL, RULE_LABEL_SQL, SEVERITY_NAME_SQL, SEVERITY_SQL
from lendwise.schemas import HISTORY_COLUMNS, LOAN_COLUMNS
from lendwise.session import job_folder
from lendwise.sources.tables import read_sources

log = logging.getLogger(__name__)

KEY = "applicant_id"
REPORT_COLUMNS = [c for c in HISTORY_COLUMNS if c != KEY]

#: Which of several reports of the same moment counts: the first by these columns, nulls last.
REPORT_PREFERENCE = {
    "credit_score": "lowest",
    "previous_defaults": "highest",
    "debt_to_income_ratio": "highest",
    "late_payments": "highest",
    "on_time_payments": "lowest",
    "previous_loans": "lowest",
}


def _preference() -> Column:
    """A value that is least for the preferred report; NaN counts as the highest ratio."""
    parts = []
    for name, wanted in REPORT_PREFERENCE.items():
        value = F.col(name).cast("double")
        parts += [value.isNull(), value] if wanted == "lowest" else [value.isNull(), ~F.isnan(value), -value]
    return F.struct(*[part.alias(f"p{i}") for i, part in enumerate(parts)])


def reports_in_order(history: DataFrame) -> DataFrame:
    """One report per applicant and moment, with the time of the applicant's next one (``next_at``)."""
    reports = (
        history.groupBy(KEY, "reported_at")
        .agg(F.min_by(F.struct(*REPORT_COLUMNS), _preference()).alias("report"))
        .select(KEY, "report.*")
    )
    return reports.withColumn("next_at", F.lead("reported_at").over(Window.partitionBy(KEY).orderBy("reported_at")))


def history_as_of_application(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan with the applicant's latest credit report at or before its application.

    The rule label then says what was known when the loan was applied for;
    it is null where no report existed yet.
    """
    loans, history = read_sources(spark, folder, "loan_details", "loan_history")
    in_force = (F.col("applied_at") >= F.col("reported_at")) & (
        F.col("next_at").isNull() | (F.col("applied_at") < F.col("next_at"))
    )
    joined = salted_join(loans, reports_in_order(history), KEY, "left", ["loan_id"], condition=in_force)
    label = F.when(F.col("reported_at").isNotNull(), rule_risk_label())
    return joined.select(*LOAN_COLUMNS, *REPORT_COLUMNS, label.alias("risk_label"))


HISTORY_AS_OF_APPLICATION_SQL = (
    f"SELECT {', '.join('l.' + c for c in LOAN_COLUMNS)}, {', '.join(REPORT_COLUMNS)}, "
    f"CASE WHEN reported_at IS NOT NULL THEN {RULE_LABEL_SQL} END AS risk_label "
    "FROM loan_details l LEFT JOIN loan_history h ON l.applicant_id = h.applicant_id AND reported_at <= applied_at "
    "QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC NULLS LAST, "
    + ", ".join(f"{c} {'ASC' if wanted == 'lowest' else 'DESC'} NULLS LAST" for c, wanted in REPORT_PREFERENCE.items())
    + ") = 1"
)


def risk_migration_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between rule risk labels from one credit report to the applicant's next, with the loan amount behind them.

    Reports of the same moment count as one with their worst label.
    """
    loans, history = read_sources(spark, folder, "loan_details", "loan_history")
    labels = pf.labelled_history(history).groupBy(KEY, "reported_at").agg(F.max("severity").alias("from"))
    following = F.lead("from").over(Window.partitionBy(KEY).orderBy("reported_at"))
    moves = labels.withColumn("to", following).where(F.col("to").isNotNull())
    per_applicant = moves.groupBy(KEY, "from", "to").agg(F.count(F.lit(1)).alias("moves"))
    amounts = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.sum("loan_amount").alias("amount"))
    return (
        per_applicant.join(amounts, KEY, "left")
        .groupBy(severity_label("from").alias("from_label"), severity_label("to").alias("to_label"))
        .agg(
            F.sum("moves").alias("moves"),
            F.count(F.lit(1)).alias("applicants"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        )
    )


RISK_MIGRATION_MATRIX_SQL = (
    f"WITH labelled AS (SELECT applicant_id, reported_at, {RULE_LABEL_SQL} AS risk_label FROM loan_history), "
    f"reports AS (SELECT applicant_id, reported_at, max({SEVERITY_SQL}) AS s FROM labelled GROUP BY 1, 2), "
    "moves AS (SELECT applicant_id, s AS a, lead(s) OVER (PARTITION BY applicant_id ORDER BY reported_at) AS b FROM reports), "
    "amounts AS (SELECT applicant_id, sum(loan_amount) AS amount FROM loan_details GROUP BY 1), "
    "makers AS (SELECT a, b, applicant_id, count(*) AS n FROM moves WHERE b IS NOT NULL GROUP BY ALL) "
    f"SELECT {SEVERITY_NAME_SQL.format('a')} AS from_label, {SEVERITY_NAME_SQL.format('b')} AS to_label, "
    "CAST(sum(n) AS BIGINT) AS moves, count(*) AS applicants, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount "
    "FROM makers LEFT JOIN amounts USING (applicant_id) GROUP BY a, b"
)


def scorecard_vs_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants, forms and loans per pair of scorecard band and rule label, where an applicant has both.

    All loans of an applicant share their worst rule label, so forms meet one
    row per applicant with a loan count, and no form-loan pair is built.
    """
    forms, receipts, applicants, loans, history = read_sources(
        spark, folder, "loan_applications", "form_receipts", "loan_applicants", "loan_details", "loan_history"
    )
    graded = with_scorecard(forms).where(F.col("risk_label").isNotNull())
    graded = graded.select(F.col(KEY).alias("application_id"), F.col("risk_label").alias("scorecard_label")).distinct()
    links = receipts.where(F.col(KEY).isNotNull()).select("application_id", KEY).distinct()
    rule = pf.worst_label_by_key(applicants, loans, history).join(pf.key_counts(loans, "m"), KEY)
    rule = rule.select(KEY, "m", severity_label("severity").alias("rule_label"))
    pairs = salted_join(links.join(graded, "application_id"), rule, KEY, spread_by=["application_id"])
    labels = ["scorecard_label", "rule_label"]
    per_applicant = pairs.groupBy(*labels, KEY).agg(F.first("m").alias("m"))
    per_form = pairs.groupBy(*labels, "application_id").agg(F.lit(1).alias("one"))
    return (
        per_applicant.groupBy(*labels)
        .agg(F.count(F.lit(1)).alias("applicants"), F.sum("m").alias("loans"))
        .join(per_form.groupBy(*labels).agg(F.count("one").alias("forms")), labels)
        .select(*labels, "applicants", "forms", "loans")
    )


SCORECARD_VS_RULE_AGREEMENT_SQL = (
    f"WITH forms AS (SELECT DISTINCT applicant_id AS application_id, risk_label AS scorecard_label FROM ({SCORED_FORM_TABLE_SQL}) f "
    "WHERE risk_label IS NOT NULL), "
    f"loans AS (SELECT applicant_id, loan_id, max({SEVERITY_SQL}) AS s FROM ({LABELLED_PORTFOLIO_SQL}) l GROUP BY 1, 2) "
    f"SELECT scorecard_label, {SEVERITY_NAME_SQL.format('s')} AS rule_label, count(DISTINCT applicant_id) AS applicants, "
    "count(DISTINCT application_id) AS forms, count(DISTINCT loan_id) AS loans "
    "FROM form_receipts JOIN forms USING (application_id) JOIN loans USING (applicant_id) GROUP BY scorecard_label, s"
)


def arrived_records(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Records (record_id, dated_at) with the earliest of their ``arrivals`` (record_id, arrived_at), which may repeat.

    Ids and times take little room in files, so that a table of millions of rows
    can look small enough to broadcast.  The merge join keeps both sides off the driver.
    """
    first = arrivals.groupBy("record_id").agg(F.min("arrived_at").alias("arrived_at"))
    return records.join(first.hint("merge"), "record_id")


def late_records(arrived: DataFrame, source: str) -> DataFrame:
    """``arrived_records`` dated before one that had arrived strictly earlier, and by how many seconds.

    The latest date so far is kept per arrival time, in two steps: over days, whose
    number is small whatever the data size, and over the times within a day.
    ``arrived`` is read several times.
    """
    day = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).alias("day")
    times = arrived.groupBy("arrived_at", day).agg(F.max("dated_at").alias("latest"))
    before = lambda window: F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = times.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", before(Window.orderBy("day")).alias("days_before"))
    times = times.withColumn("same_day", before(Window.partitionBy("day").orderBy("arrived_at"))).join(days, "day")
    times = times.select("arrived_at", F.greatest("days_before", "same_day").alias("latest_before"))
    late_by = F.unix_micros("latest_before") - F.unix_micros("dated_at")
    return (
        salted_join(arrived, times, "arrived_at", spread_by=["record_id"], strategy="merge")
        .where("latest_before > dated_at")
        .select(
            F.lit(source).alias("source"), "record_id", "dated_at", "arrived_at",
            F.ceil(late_by / F.lit(1_000_000)).cast("long").alias("late_seconds"),
        )
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and application forms that arrived after later-dated ones, to size the streams' lateness allowance.

    Records are joined to their arrivals once and stored.  The late ones are
    written beside them, and their number and largest delay per source are logged.
    """
    loans, loads, forms, receipts = read_sources(
        spark, folder, "loan_details", "loan_arrivals", "loan_applications", "form_receipts"
    )
    text_id = F.col("loan_id").cast("string").alias("record_id")
    arrived = {
        "loan_details": arrived_records(
            loans.select(text_id, F.col("applied_at").alias("dated_at")),
            loads.select(text_id, F.col("loaded_at").alias("arrived_at")),
        ),
        "loan_applications": arrived_records(
            forms.groupBy(F.col(KEY).alias("record_id")).agg(F.min("submitted_at").alias("dated_at")),
            receipts.select(F.col("application_id").alias("record_id"), F.col("received_at").alias("arrived_at")),
        ),
    }
    out = job_folder(spark, "late_arrivals", uuid.uuid4().hex)
    for source, records in arrived.items():
        records.write.parquet(f"{out}/arrived/{source}")
        late_records(spark.read.parquet(f"{out}/arrived/{source}"), source).write.mode("append").parquet(f"{out}/records")
    late = spark.read.parquet(f"{out}/records")
    late_arrival_summary(late).coalesce(1).write.parquet(f"{out}/summary")
    for row in spark.read.parquet(f"{out}/summary").collect():
        log.info("%s: %d late records, by up to %d seconds", *row)
    return late


def late_arrival_summary(late: DataFrame) -> DataFrame:
    """Late records and the largest delay per source of a ``late_arrival_report``."""
    return late.groupBy("source").agg(F.count(F.lit(1)).alias("late_records"), F.max("late_seconds").alias("largest"))


_LATE_SQL = (
    "SELECT '{source}' AS source, record_id, dated_at, arrived_at, "
    "CAST(ceil((epoch_us(latest) - epoch_us(dated_at)) / 1000000) AS BIGINT) AS late_seconds FROM ("
    "SELECT *, max(dated_at) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) "
    "AS latest FROM ({records}) r JOIN ({arrivals}) a USING (record_id)) x WHERE latest > dated_at"
)
LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    [
        _LATE_SQL.format(
            source="loan_details",
            records="SELECT CAST(loan_id AS VARCHAR) AS record_id, applied_at AS dated_at FROM loan_details",
            arrivals="SELECT CAST(loan_id AS VARCHAR) AS record_id, min(loaded_at) AS arrived_at FROM loan_arrivals GROUP BY 1",
        ),
        _LATE_SQL.format(
            source="loan_applications",
            records="SELECT applicant_id AS record_id, min(submitted_at) AS dated_at FROM loan_applications GROUP BY 1",
            arrivals="SELECT application_id AS record_id, min(received_at) AS arrived_at FROM form_receipts GROUP BY 1",
        ),
    ]
)
