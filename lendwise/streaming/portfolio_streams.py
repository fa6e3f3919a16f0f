"""Streams of arriving loans joined to the static applicant and history tables.

Each micro-batch of loans is handled with batch operators inside
``foreachBatch``: it is reduced per applicant before it meets the static
tables (rule-band counts), or joined with the salted join (alerts and
scoring), so the pooled account's loans never land in a single task.
Outputs are written to ``batch_id=<n>`` partitions with dynamic partition
overwrite; replaying a batch replaces its own partition.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from lendwise.functions.rules import rule_is_high, rule_risk_label
from lendwise.operators import portfolio as pf
from lendwise.operators.forest import FittedRiskModel, score
from lendwise.operators.joins import salted_join
from lendwise.plans.batch_jobs import saved_scoring_model
from lendwise.plans.portfolio_reports import RULE_RISK_DISTRIBUTION_SQL
from lendwise.plans.sql_parts import LABELLED_PORTFOLIO_SQL
from lendwise.schemas import LOAN_DETAILS, PORTFOLIO_TABLES, RESULT_COLUMNS, RESULT_SCHEMA, SOURCE_SCHEMAS
from lendwise.session import job_folder
from lendwise.sources.tables import path_exists, read_table
from lendwise.streaming.sources import run_until_caught_up, stream_table

KEY = "applicant_id"


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of ``path`` with ``df`` (idempotent on replay)."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# ---------------------------------------------------------------------------
# Running counts per rule label


TOTALS = "risk_label string, n long, batch_id long"


def latest_totals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The totals written by the latest batch of all, or before ``before``; None if there is none."""
    if not path_exists(spark, path):
        return None
    written = spark.read.schema(TOTALS).parquet(path)
    earlier = written if before is None else written.where(F.col("batch_id") < before)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return written.where(F.col("batch_id") == last).drop("batch_id")


def band_count_stream(
    loans: DataFrame, applicants: DataFrame, history: DataFrame, output: str, checkpoint: str
):
    """Keep running portfolio row counts per rule label as loans arrive.

    Each batch's loans are counted per applicant (reduced before the
    shuffle), weighted by (applicant rows x history rows per label), and
    added to the totals of the previous batch.  The new totals are written
    under the batch id, so a replayed batch recomputes the same totals from
    the same predecessor.  Each batch reads only the previous totals, a few
    rows, never the whole past.  ``running_counts`` reads the newest; nothing
    that it may be reading is ever overwritten by a later batch.
    """
    weights = pf.label_weights(applicants, history)
    totals_path = f"{output}/totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        increments = (
            pf.key_counts(batch, "m")
            .join(weights, KEY)
            .groupBy("risk_label")
            .agg(F.sum(F.col("m") * F.col("w")).cast("long").alias("n"))
        )
        previous = latest_totals(spark, totals_path, batch_id)
        totals = increments if previous is None else previous.unionByName(increments)
        totals = totals.groupBy("risk_label").agg(F.sum("n").cast("long").alias("n"))
        write_batch(totals.coalesce(1), totals_path, batch_id)

    writer = loans.writeStream.foreachBatch(process)
    return run_until_caught_up(writer, checkpoint)


def running_counts(spark: SparkSession, output: str) -> DataFrame:
    """Portfolio rows per rule label after the newest batch; no rows before the first."""
    found = latest_totals(spark, f"{output}/totals")
    return spark.createDataFrame([], "risk_label string, n long") if found is None else found


#: Once the stream is consumed the counts equal the batch rule-label distribution.
STREAMING_RULE_BAND_COUNTS_SQL = RULE_RISK_DISTRIBUTION_SQL


def streaming_rule_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running portfolio counts per rule label over the loan stream."""
    root = job_folder(spark, "streams", "rule_band_counts", _tag(folder))
    band_count_stream(
        stream_table(spark, folder, "loan_details"),
        read_table(spark, folder, "loan_applicants"),
        read_table(spark, folder, "loan_history"),
        f"{root}/output",
        f"{root}/checkpoint",
    )
    return running_counts(spark, f"{root}/output")


# ---------------------------------------------------------------------------
# HIGH-risk alerts


def high_risk_basis(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """HIGH history rows, repeated once per applicant row of the same applicant."""
    high = history.where(F.col(KEY).isNotNull() & rule_is_high(F.col("credit_score"), F.col("previous_defaults"), F.col("debt_to_income_ratio")))
    keys = applicants.where(F.col(KEY).isNotNull()).select(KEY)
    return high.select(KEY, "credit_score", "previous_defaults", "debt_to_income_ratio").join(keys, KEY)


ALERT_COLUMNS = ["loan_id", KEY, "credit_score", "previous_defaults", "debt_to_income_ratio", "applied_at"]

STREAMING_HIGH_RISK_ALERTS_SQL = (
    f"SELECT {', '.join(ALERT_COLUMNS)} FROM ({LABELLED_PORTFOLIO_SQL}) l WHERE risk_label = 'HIGH'"
)


def alert_stream(loans: DataFrame, applicants: DataFrame, history: DataFrame, output: str, checkpoint: str):
    """Append one alert per arriving portfolio row labelled HIGH by the rule."""
    basis = high_risk_basis(applicants, history)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("loan_id", KEY, "applied_at")
        alerts = salted_join(arrived, basis, KEY, spread_by=["loan_id"]).select(*ALERT_COLUMNS)
        write_batch(alerts, output, batch_id)

    return run_until_caught_up(loans.writeStream.foreachBatch(process), checkpoint)


def streaming_high_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for arriving loans whose portfolio rows the rule labels HIGH."""
    root = job_folder(spark, "streams", "high_risk_alerts", _tag(folder))
    alert_stream(
        stream_table(spark, folder, "loan_details"),
        read_table(spark, folder, "loan_applicants"),
        read_table(spark, folder, "loan_history"),
        f"{root}/alerts",
        f"{root}/checkpoint",
    )
    types = {f.name: f for table in PORTFOLIO_TABLES for f in SOURCE_SCHEMAS[table]}
    return spark.read.schema(StructType([types[c] for c in ALERT_COLUMNS])).parquet(f"{root}/alerts").select(*ALERT_COLUMNS)


# ---------------------------------------------------------------------------
# Incremental scoring with a saved model


def incremental_scoring_stream(
    loans: DataFrame,
    applicants: DataFrame,
    history: DataFrame,
    fitted: FittedRiskModel,
    output: str,
    checkpoint: str,
):
    """Score loans that arrived since the last run and append them to the results.

    The file source remembers which loan files were processed, so a run
    picks up only new arrivals and resumes after a stop.  A batch is joined once
    and written to ``<output>/portfolio``.  From there, rows with a null or NaN
    numeric feature go to ``<output>/quarantine`` and the others are scored.
    """
    profiles = pf.applicant_profiles(applicants, history)
    columns = ["loan_id", *RESULT_COLUMNS]

    def process(batch: DataFrame, batch_id: int) -> None:
        joined = salted_join(batch, profiles, KEY, spread_by=["loan_id"]).withColumn("risk_label", rule_risk_label())
        write_batch(joined, f"{output}/portfolio", batch_id)
        stored = batch.sparkSession.read.schema(joined.schema.add("batch_id", "long")).parquet(f"{output}/portfolio")
        labelled = stored.where(F.col("batch_id") == batch_id).drop("batch_id")
        write_batch(pf.quarantined_rows(labelled), f"{output}/quarantine", batch_id)
        scored = score(fitted, pf.usable_rows(labelled)).select(*columns)
        write_batch(scored, f"{output}/results", batch_id)

    return run_until_caught_up(loans.writeStream.foreachBatch(process), checkpoint)


def incremental_portfolio_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score newly arrived loans with the saved scoring model and append them to the results."""
    fitted = saved_scoring_model(spark, folder)
    root = job_folder(spark, "streams", "incremental_scoring", _tag(folder))
    incremental_scoring_stream(
        stream_table(spark, folder, "loan_details"),
        read_table(spark, folder, "loan_applicants"),
        read_table(spark, folder, "loan_history"),
        fitted,
        f"{root}/output",
        f"{root}/checkpoint",
    )
    return spark.read.schema(StructType([LOAN_DETAILS["loan_id"], *RESULT_SCHEMA])).parquet(f"{root}/output/results")
