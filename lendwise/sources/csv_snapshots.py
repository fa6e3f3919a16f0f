"""CSV snapshot folders that round-trip every value of the source tables.

Spark's CSV defaults lose information: the writer trims outer spaces, the
default escape character is a backslash, line breaks inside values split
records unless multi-line parsing is on, and timestamps are written to
millisecond precision.  The options below keep outer spaces, empty strings
apart from nulls, quotes, commas, line breaks, non-ASCII text, NaN and
microsecond timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Options shared by the writer and the reader.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

#: Nulls are written as an unquoted empty field and empty strings as "".
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}

#: The reader turns an unquoted empty field into NULL_MARK and then every
#: field equal to its null marker into null; a quoted "" stays an empty
#: string.  (With an empty null marker both would become null.)  Only a
#: stored value consisting of the single NUL character would be misread.
NULL_MARK = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARK, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


#: Most rows of one file.  Files with line breaks inside values cannot be split
#: by their readers, so a large table is landed as many files.
FILE_ROWS = 1_000_000


def write_snapshot(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write ``df`` as a header CSV folder of gzip files, replacing the folder's previous contents.

    As text the tables take several times the room of their Parquet files.
    Readers tell the compression by the files' names.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS, maxRecordsPerFile=file_rows, compression="gzip").csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a snapshot folder with a declared schema (no inference pass).

    FAILFAST makes a malformed record fail the read instead of turning it
    into nulls.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot taking names from the header and types from the data.

    Inference scans the data once more and reads ``007`` back as 7; prefer
    ``read_snapshot`` with a schema.
    """
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)
