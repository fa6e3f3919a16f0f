"""Checks on the raw sources before they are joined and scored.

Repeated rows multiply through the portfolio join, spelling variants split
groups, and null keys silently drop loans, so these reports are run on the
landed sources first.  Each is one aggregation per table (partial
aggregation before the shuffle), combined with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lendwise.functions.text import canonical_text
from lendwise.schemas import PORTFOLIO_TABLES, SOURCE_SCHEMAS
from lendwise.sources.tables import read_table

KEY = "applicant_id"

#: The four source tables checked for exact repeats.
REPEAT_CHECKED_TABLES = ("loan_applicants", "loan_details", "loan_history", "loan_applications")


class ValidationError(RuntimeError):
    """Raised when the sources fail validation (for example a null key)."""


def repeat_summary(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct_rows and repeated_keys (first column) of one table.

    Grouping by every column treats null as equal to null and NaN as equal
    to NaN, which is what an exact repeat means here.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy(df.columns[0]).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return by_key.agg(
        F.lit(name).alias("table_name"),
        total("_rows").alias("rows"),
        total("_distinct").alias("distinct_rows"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_keys"),
    )


def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows and repeated first-column values per source table."""
    parts = [repeat_summary(name, read_table(spark, folder, name)) for name in REPEAT_CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_SOURCE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {name}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM (SELECT {first} FROM {name} GROUP BY {first} HAVING count(*) > 1)) AS BIGINT) "
    "AS repeated_keys"
    for name, first in (
        ("loan_applicants", "applicant_id"),
        ("loan_details", "loan_id"),
        ("loan_history", "applicant_id"),
        ("loan_applications", "applicant_id"),
    )
)


def history_report_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants with two or more differing credit-history reports."""
    history = read_table(spark, folder, "loan_history")
    return (
        history.distinct()
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.min("credit_score").alias("min_score"),
            F.max("credit_score").alias("max_score"),
            F.max("reported_at").alias("latest_reported_at"),
        )
        .where(F.col("reports") >= 2)
    )


HISTORY_REPORT_CONFLICTS_SQL = (
    "SELECT applicant_id, CAST(count(*) AS BIGINT) AS reports, min(credit_score) AS min_score, "
    "max(credit_score) AS max_score, max(reported_at) AS latest_reported_at "
    "FROM (SELECT DISTINCT * FROM loan_history) h GROUP BY applicant_id HAVING count(*) >= 2"
)

#: Category and region columns checked for spelling variants, per table.
SPELLING_CHECKED = {
    "loan_applicants": ("gender", "employment_type", "education", "state"),
    "loan_details": ("loan_purpose",),
}


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Values that differ only in case or outer white space, per column."""
    parts = []
    for table, columns in SPELLING_CHECKED.items():
        df = read_table(spark, folder, table).select(*columns)
        long = df.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c")))
    values = reduce(DataFrame.unionByName, parts)
    return (
        values.groupBy("column_name", canonical_text("value").alias("canonical"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_c").cast("long").alias("rows"))
        .where(F.col("spellings") > 1)
    )


CATEGORY_SPELLING_VARIANTS_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM {t} WHERE {c} IS NOT NULL"
        for t, cols in SPELLING_CHECKED.items()
        for c in cols
    )
    + ") SELECT column_name, upper(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS canonical, "
    "CAST(count(DISTINCT value) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows FROM v "
    "GROUP BY 1, 2 HAVING count(DISTINCT value) > 1"
)

#: Key columns that must never be null in the portfolio sources.
KEY_COLUMNS = {
    "loan_applicants": ("applicant_id",),
    "loan_details": ("loan_id",),
    "loan_history": ("applicant_id",),
}


def null_profile_columns(df: DataFrame) -> list:
    """Aggregates giving rows, and nulls and NaN values per column, of ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        aggs.append(F.count(F.when(F.col(field.name).isNull(), 1)).alias(f"n_{field.name}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(field.name), 1)).alias(f"x_{field.name}"))
    return aggs


def profile_rows(name: str, df: DataFrame, values: dict) -> list[dict]:
    """Profile rows (as dicts) from the values of ``null_profile_columns``."""
    return [
        {
            "table_name": name,
            "column_name": f.name,
            "rows": values["_rows"],
            "nulls": values[f"n_{f.name}"],
            "nans": values.get(f"x_{f.name}", 0),
        }
        for f in df.schema.fields
    ]


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls and NaN values (doubles only)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        aggs.append(F.count(F.when(F.col(field.name).isNull(), 1)).alias(f"n_{field.name}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count(F.when(F.isnan(field.name), 1)).alias(f"x_{field.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{field.name}"))
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n_{f.name}").alias("nulls"),
                    F.col(f"x_{f.name}").alias("nans"),
                )
                for f in df.schema.fields
            ]
        )
    )
    return wide.select(F.col("_rows").alias("rows"), stack.alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "rows", "c.nulls", "c.nans"
    )


def validate_profile(profile_rows) -> None:
    """Raise ``ValidationError`` when a key column of a source holds nulls."""
    bad = [
        f"{r['table_name']}.{r['column_name']} has {r['nulls']} nulls"
        for r in profile_rows
        if r["column_name"] in KEY_COLUMNS.get(r["table_name"], ()) and r["nulls"] > 0
    ]
    if bad:
        raise ValidationError("source validation failed: " + "; ".join(bad))


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and NaN values per column of the three portfolio sources.

    The profile is one small row per column; it is validated (null keys fail
    the run) and returned.
    """
    parts = [null_profile(name, read_table(spark, folder, name)) for name in PORTFOLIO_TABLES]
    profile = reduce(DataFrame.unionByName, parts)
    rows = profile.collect()
    validate_profile(rows)
    return spark.createDataFrame(rows, profile.schema)


SOURCE_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {field.name} IS NULL) AS BIGINT) AS nulls, "
    + (
        f"CAST(count(*) FILTER (WHERE isnan({field.name})) AS BIGINT) AS nans "
        if isinstance(field.dataType, T.DoubleType)
        else "CAST(0 AS BIGINT) AS nans "
    )
    + f"FROM {table}"
    for table in PORTFOLIO_TABLES
    for field in SOURCE_SCHEMAS[table].fields
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source table, repeats included (Parquet answers from file metadata)."""
    parts = [
        read_table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in REPEAT_CHECKED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in REPEAT_CHECKED_TABLES
)
