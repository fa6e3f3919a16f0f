"""Streaming readers for tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.schemas import SOURCE_SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream.

    The table is ``<folder>/<name>.parquet``, one file or a folder of files.
    Files that arrive later are named ``<name>_<number>.parquet`` beside it, or
    are added to the table's folder.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{.parquet,_[0-9]*.parquet}}")


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes everything available, then stops; returns it after it ends."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
