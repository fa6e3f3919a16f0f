"""Streams of arriving application forms: scoring, de-duplication and daily counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.dates import utc_date
from lendwise.functions.scorecard import with_scorecard
from lendwise.plans.scorecard_reports import SCORED_FORMS_SQL
from lendwise.session import job_folder
from lendwise.streaming.sources import run_until_caught_up, stream_table

SCORED_STREAM_COLUMNS = [
    "applicant_id", "submitted_at", "monthly_emi", "dti_ratio", "ltv_ratio", "risk_score", "risk_label", "default_flag",
]
DEDUP_COLUMNS = ["applicant_id", "applicant_name", "loan_amount", "submitted_at"]

#: Once the stream is consumed: every form scored as in the batch scorecard.
STREAMING_APPLICATION_SCORECARD_SQL = f"SELECT {', '.join(SCORED_STREAM_COLUMNS)} FROM ({SCORED_FORMS_SQL}) s"

#: One row per applicant_id; copies of a form are identical.
STREAMING_APPLICATION_DEDUP_SQL = f"SELECT DISTINCT {', '.join(DEDUP_COLUMNS)} FROM loan_applications"


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def scorecard_stream(forms: DataFrame, output: str, checkpoint: str):
    """Score each arriving form with the points scorecard; append to a Parquet table.

    A per-row projection needs no state; the file sink's commit log makes the
    append exactly-once across restarts.
    """
    scored = with_scorecard(forms).select(*SCORED_STREAM_COLUMNS)
    return run_until_caught_up(scored.writeStream.format("parquet").option("path", output), checkpoint)


def streaming_application_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "streams", "application_scorecard", _tag(folder))
    scorecard_stream(stream_table(spark, folder, "loan_applications"), f"{root}/scored", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scored")


def dedup_stream(forms: DataFrame, output: str, checkpoint: str):
    """Pass each form on the first time its applicant_id is seen, however late a copy comes.

    The seen keys live in the state store under the checkpoint (one entry per
    applicant, spread over the state partitions); there is no watermark, so
    a resubmission is dropped whenever it arrives.
    """
    first = forms.dropDuplicates(["applicant_id"]).select(*DEDUP_COLUMNS)
    return run_until_caught_up(first.writeStream.format("parquet").option("path", output), checkpoint)


def streaming_application_dedup(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "streams", "application_dedup", _tag(folder))
    dedup_stream(stream_table(spark, folder, "loan_applications"), f"{root}/forms", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/forms")


def daily_count_stream(forms: DataFrame, output: str, checkpoint: str, lateness: str = "21 days"):
    """Forms per submission day (UTC) and band, each day closed after ``lateness``.

    Event-time tumbling windows with a watermark: a day's row is appended
    once the watermark passes its end, and forms arriving later than the
    allowance are not counted.
    """
    scored = with_scorecard(forms)
    counts = (
        scored.withWatermark("submitted_at", lateness)
        .groupBy(F.window("submitted_at", "1 day"), "risk_label")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(utc_date(F.col("window.start")).alias("day"), "risk_label", "n")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    return run_until_caught_up(writer, checkpoint)


def streaming_daily_application_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = job_folder(spark, "streams", "daily_application_counts", _tag(folder))
    daily_count_stream(stream_table(spark, folder, "loan_applications"), f"{root}/counts", f"{root}/checkpoint")
    return spark.read.schema("day date, risk_label string, n long").parquet(f"{root}/counts")
