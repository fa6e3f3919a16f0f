"""Application forms matched to their receipts while both keep arriving."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.session import job_folder
from lendwise.streaming.sources import run_until_caught_up, stream_table

MATCHES = "application_id string, submitted_at timestamp, receipt_id long, applicant_id long, received_at timestamp"

#: How long after its form a receipt may come, and how far behind later-dated rows a row may be stored.
MATCH_WITHIN = "30 days"
LATENESS = "60 days"


def receipt_match_stream(forms: DataFrame, receipts: DataFrame, output: str, checkpoint: str):
    """Append one row per form and receipt that match, and one per form that got no receipt in time.

    Copies of a form count once.  Both streams have a watermark, and the join
    bounds the time between its sides, so Spark forgets forms and receipts that
    can no longer match; a form without a match is written then.  The file
    sink's log and the checkpoint make the output exactly-once.
    """
    first = (
        forms.select(F.col("applicant_id").alias("application_id"), "submitted_at")
        .withWatermark("submitted_at", LATENESS)
        .dropDuplicates(["application_id", "submitted_at"])
    )
    received = receipts.select(F.col("application_id").alias("form"), "receipt_id", "applicant_id", "received_at")
    in_time = F.expr(
        f"application_id = form AND received_at >= submitted_at AND received_at <= submitted_at + INTERVAL {MATCH_WITHIN}"
    )
    matched = first.join(received.withWatermark("received_at", LATENESS), in_time, "left_outer").drop("form")
    writer = matched.writeStream.outputMode("append").format("parquet").option("path", output)
    return run_until_caught_up(writer, checkpoint)


def streaming_receipt_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match forms to receipts up to 30 days later, and report forms that got none."""
    root = job_folder(spark, "streams", "receipt_matching", hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])
    tables = [stream_table(spark, folder, name) for name in ("loan_applications", "form_receipts")]
    receipt_match_stream(*tables, f"{root}/matches", f"{root}/checkpoint")
    return spark.read.schema(MATCHES).parquet(f"{root}/matches")
