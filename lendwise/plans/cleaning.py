"""The portfolio with each loan once.

Repeated and outdated applicant records and credit reports multiply loans in
the plain portfolio join.  Here every applicant has one current record and one
current report; loans whose applicant has none, or contradicting ones, are set
aside with the reason.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendwise.functions.text import canonical_text
from lendwise.operators.current import current_records
from lendwise.operators.joins import salted_join
from lendwise.plans.batch_jobs import WAREHOUSE_DB
from lendwise.schemas import (
    APPLICANT_COLUMNS,
    CATEGORY_FEATURES,
    HISTORY_COLUMNS,
    LOAN_COLUMNS,
    LOAN_DETAILS,
    PORTFOLIO_TABLES,
    SOURCE_SCHEMAS,
)
from lendwise.session import job_folder
from lendwise.sources import warehouse as wh
from lendwise.sources.tables import path_exists, read_sources

KEY = "applicant_id"

#: Text columns whose spellings are merged in usable loans.
SPELLED = [*CATEGORY_FEATURES, "state"]

CLEAN_COLUMNS = ["loan_id", *APPLICANT_COLUMNS, *[c for c in (*LOAN_COLUMNS, *HISTORY_COLUMNS) if c not in ("loan_id", KEY)]]

CLEAN_TABLE, QUARANTINE_TABLE = "clean_portfolio", "loan_quarantine"


def resolved_loans(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Every loan once, with its applicant's current record and report, and the ``reason`` to set it aside.

    ``reason`` is null for usable loans, else the first that applies of
    no_applicant, conflicting_applicant, no_report and conflicting_report.  The
    people are put together first, one row each; then the loan book is shuffled
    once, with the rows of large accounts spread over several tasks.
    """
    records = current_records(applicants, KEY, "updated_at", "record", "record_conflict")
    reports = current_records(history, KEY, "reported_at", "report", "report_conflict")
    people = records.join(reports, KEY, "full")
    joined = salted_join(loans, people, KEY, how="left", spread_by=["loan_id"])
    reason = (
        F.when(F.col("record").isNull(), "no_applicant")
        .when(F.col("record_conflict"), "conflicting_applicant")
        .when(F.col("report").isNull(), "no_report")
        .when(F.col("report_conflict"), "conflicting_report")
    )
    own = [c for c in LOAN_COLUMNS if c != "loan_purpose"]
    return joined.select(*own, "record.*", "report.*", "loan_purpose", reason.alias("reason"))


def clean_portfolio(spark: SparkSession, applicants: DataFrame, loans: DataFrame, history: DataFrame, root: str) -> DataFrame:
    """Write usable and quarantined loans, replace both published tables, and count loans per reason.

    All loans are written in one pass.  The tables ``clean_portfolio`` and
    ``loan_quarantine`` are then pointed at their part of it.  The counts, with a
    null reason for usable loans, are written as ``report`` beside the loans and returned.
    """
    path = f"{root}/{WAREHOUSE_DB}.db/{CLEAN_TABLE}/{uuid.uuid4().hex}"
    usable = F.col("reason").isNull()
    resolved = resolved_loans(applicants, loans, history)
    spelled = {c: F.when(usable, canonical_text(c)).otherwise(F.col(c)) for c in SPELLED}
    outcome = F.when(usable, "clean").otherwise("quarantine")
    resolved.withColumns({**spelled, "outcome": outcome}).write.partitionBy("outcome").parquet(f"{path}/loans")
    types = {f.name: f for name in PORTFOLIO_TABLES for f in SOURCE_SCHEMAS[name]}
    tables = {
        "clean": (CLEAN_TABLE, StructType([types[c] for c in CLEAN_COLUMNS])),
        "quarantine": (QUARANTINE_TABLE, StructType([*LOAN_DETAILS, StructField("reason", StringType())])),
    }
    for part, (table, schema) in tables.items():
        location = f"{path}/loans/outcome={part}"
        if not path_exists(spark, location):
            spark.createDataFrame([], schema).write.parquet(location)
        wh.point_table(spark, WAREHOUSE_DB, table, location, schema, root)
    loans_written = spark.read.schema("reason string").parquet(f"{path}/loans")
    loans_written.groupBy("reason").agg(F.count("*").alias("loans")).coalesce(1).write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def portfolio_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the three sources into a portfolio with each loan once; returns the published table."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    sources = read_sources(spark, folder, *PORTFOLIO_TABLES)
    clean_portfolio(spark, *sources, job_folder(spark, "cleaning", tag))
    return wh.read_table(spark, WAREHOUSE_DB, CLEAN_TABLE)


_CURRENT_SQL = (
    "SELECT * FROM (SELECT DISTINCT * FROM {table}) r QUALIFY {dated} = max({dated}) OVER (PARTITION BY applicant_id)"
)
_ONE_SQL = "SELECT * FROM ({current}) c QUALIFY count(*) OVER (PARTITION BY applicant_id) = 1"
_RECORDS_SQL = _ONE_SQL.format(current=_CURRENT_SQL.format(table="loan_applicants", dated="updated_at"))
_REPORTS_SQL = _ONE_SQL.format(current=_CURRENT_SQL.format(table="loan_history", dated="reported_at"))

#: The cleaned portfolio: loans with exactly one current record and one current report.
PORTFOLIO_CLEANING_SQL = (
    "SELECT "
    + ", ".join(f"upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS {c}" if c in SPELLED else c for c in CLEAN_COLUMNS)
    + f" FROM loan_details JOIN ({_RECORDS_SQL}) a USING (applicant_id) JOIN ({_REPORTS_SQL}) h USING (applicant_id)"
)
