"""Partitioned reads of source tables from a relational database over JDBC.

A whole-table extract through one connection is a single task however large
the table is. ``read_jdbc_table`` splits the read on a numeric column into
``num_partitions`` range queries that run in parallel, one connection each.
When bounds are not given they are fetched with one pushed-down MIN/MAX
query; the ranges only spread the work, every row is still read exactly
once (rows outside the bounds fall into the first or last range).
Credentials are passed in by the caller, never stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.schemas import PORTFOLIO_TABLES


def bounds_query(table: str, column: str, quote: str = "") -> str:
    """A subquery for the least and greatest value of a column."""
    name = f"{quote}{column}{quote}"
    return f"(SELECT MIN({name}) AS lo, MAX({name}) AS hi FROM {table}) bounds"


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict, quote: str = ""
) -> tuple[int, int] | None:
    """MIN and MAX of ``column`` computed by the database.

    ``quote`` quotes column names that need it: double quotes in standard SQL,
    a backtick in MySQL, which reads double quotes as text.
    """
    row = spark.read.jdbc(url, bounds_query(table, column, quote), properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


#: Key values that one range covers at most.
RANGE_KEYS = 1_000_000


def range_count(lowest: int, highest: int, at_least: int) -> int:
    """Number of ranges for the keys from ``lowest`` to ``highest``; it grows with the table."""
    return max(at_least, -(-(highest - lowest + 1) // RANGE_KEYS))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetch_size: int = 10_000,
    quote: str = "",
) -> DataFrame:
    """Every row and column of ``table``, read in parallel ranges of ``partition_column``.

    ``num_partitions`` is the least number of ranges; 1 reads the table in one task.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if not partition_column or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = column_bounds(spark, url, table, partition_column, props, quote)
        if bounds is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = bounds
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=max(upper_bound, lower_bound + 1),
        numPartitions=range_count(lower_bound, upper_bound, num_partitions),
        properties=props,
    )


#: Column each portfolio source is split on.
PARTITION_COLUMNS = {"loan_applicants": "applicant_id", "loan_details": "loan_id", "loan_history": "applicant_id"}


def read_portfolio_sources(
    spark: SparkSession, url: str, properties: dict | None = None, num_partitions: int = 8
) -> dict[str, DataFrame]:
    """The three portfolio tables, each read whole and in parallel."""
    return {
        name: read_jdbc_table(spark, url, name, properties, PARTITION_COLUMNS[name], num_partitions)
        for name in PORTFOLIO_TABLES
    }
