"""Typed readers for the lending tables stored as one Parquet file or folder each."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.schemas import SOURCE_SCHEMAS


#: Options for writing tables that grow with the loan book.  The joined rows of an
#: applicant lie together and repeat many values, which this codec stores in less
#: room than Spark's default.
COMPACT = {"compression": "zstd"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Tables without a declared schema are read with the schema stored in the
    Parquet footer.  Column pruning and filter pushdown reach the scan either
    way.
    """
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage Spark reads; errors other than its absence are raised."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_sources(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def contents_tag(spark: SparkSession, folder: str, *names: str) -> str:
    """A name for what the tables hold now: it changes with the path, size or time of any of their files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = files.load([table_path(folder, name) for name in names]).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return f"{state[0]}_{state[1]}"
