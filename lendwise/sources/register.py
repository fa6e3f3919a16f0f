"""Names that point at stored results.

A result is written to a folder of its own first.  Its path is then entered
under a name, as one small file, which storage makes visible in one step.
Readers take the newest entry of a name: they see the old result or the new
one, and a run that fails before its entry leaves everything as it was.
Earlier entries and their folders stay until the storage's owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession, functions as F

from lendwise.sources.tables import path_exists

_ENTRIES = "name string, path string, number long"


def _newest(spark: SparkSession, register: str, name: str):
    if not path_exists(spark, register):
        return None
    entries = spark.read.schema(_ENTRIES).parquet(register).where(F.col("name") == name)
    return entries.orderBy(F.desc("number"), "path").first()


def current_path(spark: SparkSession, register: str, name: str) -> str | None:
    """The path entered last under ``name``, or None."""
    entry = _newest(spark, register, name)
    return entry and entry["path"]


def enter_path(spark: SparkSession, register: str, name: str, path: str) -> str:
    """Make ``path`` what ``name`` stands for from now on."""
    entry = _newest(spark, register, name)
    row = (name, path, entry["number"] + 1 if entry else 0)
    spark.createDataFrame([row], _ENTRIES).coalesce(1).write.mode("append").parquet(register)
    return path


def made_once(spark: SparkSession, root: str, name: str, make: Callable[[str], object]) -> str:
    """The path that ``make`` wrote its result to when ``name`` was first asked for."""
    register = f"{root}/register"
    found = current_path(spark, register, name)
    if found is None:
        found = f"{root}/{uuid.uuid4().hex}"
        make(found)
        enter_path(spark, register, name, found)
    return found
