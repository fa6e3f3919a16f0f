"""The applicant dimension: every version of an applicant's record with its period of validity.

Versions are stored once and never rewritten.  A merge appends those that the
store lacks.  Periods follow from the versions' times when the dimension is
read, so versions may be merged in any order, also older ones after newer ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F

from lendwise.schemas import APPLICANT_COLUMNS, LOAN_APPLICANTS
from lendwise.session import job_folder
from lendwise.sources.tables import path_exists, read_table

#: What a version is known by, and what it says.
VERSION_KEY = ["applicant_id", "updated_at"]
FACTS = [c for c in APPLICANT_COLUMNS if c not in VERSION_KEY]


def _versions(records: DataFrame) -> DataFrame:
    """One row per applicant and time, with the highest of differing facts (nulls lowest, text by code point)."""
    return records.where("applicant_id IS NOT NULL").groupBy(*VERSION_KEY).agg(F.max(F.struct(*FACTS)).alias("facts"))


def merge_extract(spark: SparkSession, store: str, extract: DataFrame) -> int:
    """Append the versions of ``extract`` that ``store`` lacks or has with lower facts; returns their number.

    Nothing stored is written again.  Merging an extract again appends nothing, also after a
    merge that broke off.
    """
    new = _versions(extract)
    if path_exists(spark, store):
        stored = _versions(spark.read.schema(LOAN_APPLICANTS).parquet(store)).withColumnRenamed("facts", "known")
        new = new.join(stored, VERSION_KEY, "left").where("known IS NULL OR facts > known")
    written = Observation()
    rows = new.select("applicant_id", "updated_at", "facts.*").select(*APPLICANT_COLUMNS)
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(store)
    return int(written.get["rows"])


def applicant_history(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version with ``valid_from``, ``valid_to`` (null for the latest) and ``is_current``."""
    versions = _versions(spark.read.schema(LOAN_APPLICANTS).parquet(store))
    following = F.lead("updated_at").over(Window.partitionBy("applicant_id").orderBy("updated_at"))
    periods = versions.select("applicant_id", "facts.*", F.col("updated_at").alias("valid_from"), following.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def applicant_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the applicant table into the stored dimension and return every version with its period."""
    store = job_folder(spark, "applicant_dimension", hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12])
    merge_extract(spark, store, read_table(spark, folder, "loan_applicants"))
    return applicant_history(spark, store)


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in FACTS)

APPLICANT_DIMENSION_SQL = f"""
WITH v AS (SELECT * FROM loan_applicants QUALIFY row_number() OVER (PARTITION BY applicant_id, updated_at ORDER BY {_ORDER}) = 1),
p AS (SELECT *, lead(updated_at) OVER (PARTITION BY applicant_id ORDER BY updated_at) AS valid_to FROM v)
SELECT applicant_id, {', '.join(FACTS)}, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM p
"""
