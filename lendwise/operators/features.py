"""Model inputs: usable rows, the reproducible 80/20 split and category codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendwise.operators import portfolio as pf
from lendwise.schemas import APPLICANT_COLUMNS, CATEGORY_FEATURES, HISTORY_COLUMNS, LOAN_COLUMNS, NUMERIC_FEATURES

TRAIN, TEST = "train", "test"
_BUCKETS = 10_000

#: Never null; together they name the loan, applicant record and report that a portfolio row was made from.
SPLIT_COLUMNS = ["loan_id", "updated_at", "reported_at"]


def split_bucket(columns: list[str], seed: int = 42) -> Column:
    """A bucket in [0, 10000) from a seeded 64-bit hash of the row's values.

    The hash reads only the row itself, so the assignment does not depend on
    partitioning, row order or cluster size, and reruns give the same split.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]), F.lit(_BUCKETS))


def with_split(
    df: DataFrame,
    seed: int = 42,
    train_share: float = 0.8,
    columns: list[str] = SPLIT_COLUMNS,
    name: str = "split",
) -> DataFrame:
    """Tag each row 'train' or 'test'; rows are assigned one by one, not by applicant."""
    cut = int(round(train_share * _BUCKETS))
    bucket = split_bucket(columns, seed)
    return df.withColumn(name, F.when(bucket < cut, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def category_code_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Frequency codes of category columns: column_name, value, n, code.

    Values are ranked by row count, most first, ties by value (code-point
    order); the rank from 0 is the code.  One extra row per column has value
    null and code = the number of distinct values: the code shared by null
    and by values never seen, with ``n`` its null-row count.
    """
    columns = columns or list(CATEGORY_FEATURES)
    long = df.select(*columns).unpivot([], columns, "column_name", "value")
    return codes_from_counts(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def label_code_table(df: DataFrame, label: str = "risk_label") -> DataFrame:
    """risk_label, n and code: rank by row count from 0, ties by label name."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).where(F.col(label).isNotNull())
    return label_codes_from_counts(counts, label)


# ---------------------------------------------------------------------------
# Dictionaries from per-applicant counts.
#
# A portfolio row is usable when none of its numeric features is null or NaN.
# Each feature belongs to one source table, so a row is usable exactly when
# its applicant row, loan row and history row are each usable on their own
# features, and the usable rows of an applicant number a_u x m_u x h_u.
# Counting codes this way never builds the applicant x loan x history rows.


def usable_part(df: DataFrame, own_columns: list[str]) -> DataFrame:
    """Rows of one source whose own numeric features are all present and not NaN."""
    features = [c for c in NUMERIC_FEATURES if c in own_columns and c != "applicant_id"]
    return df.where(pf.missing_feature(features, dict(df.dtypes)).isNull())


def usable_parts(applicants: DataFrame, loans: DataFrame, history: DataFrame):
    return (
        usable_part(applicants, APPLICANT_COLUMNS),
        usable_part(loans, LOAN_COLUMNS),
        usable_part(history, HISTORY_COLUMNS),
    )


def usable_label_counts(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """risk_label and n: usable portfolio rows per rule label."""
    a, m, h = usable_parts(applicants, loans, history)
    labels = pf.labelled_history(h).groupBy("applicant_id", "risk_label").agg(F.count(F.lit(1)).alias("h"))
    per_key = pf.key_counts(a, "a").join(pf.key_counts(m, "m"), "applicant_id")
    return (
        labels.join(per_key, "applicant_id")
        .groupBy("risk_label")
        .agg(F.sum(F.col("a") * F.col("m") * F.col("h")).cast("long").alias("n"))
    )


def usable_category_counts(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """column_name, value and n: usable portfolio rows per category value (null included).

    One per-applicant table holds a_u, m_u and h_u.  Each usable applicant
    row's categories weigh m_u x h_u, each usable loan's purpose a_u x h_u;
    the weighted values are summed by (column, value), which Spark reduces
    map-side to a handful of rows per task before the last shuffle.
    """
    a, m, h = usable_parts(applicants, loans, history)
    per_key = pf.key_counts(a, "a").join(pf.key_counts(m, "m"), "applicant_id").join(pf.key_counts(h, "h"), "applicant_id")
    applicant_cats = [c for c in CATEGORY_FEATURES if c in APPLICANT_COLUMNS]
    loan_cats = [c for c in CATEGORY_FEATURES if c in LOAN_COLUMNS]
    parts = []
    if applicant_cats:
        rows = a.select("applicant_id", *applicant_cats).join(per_key, "applicant_id")
        parts.append(
            rows.unpivot(["m", "h"], applicant_cats, "column_name", "value")
            .select("column_name", "value", (F.col("m") * F.col("h")).alias("w"))
        )
    if loan_cats:
        per_loan_key = (
            m.where(F.col("applicant_id").isNotNull())
            .groupBy("applicant_id", *loan_cats)
            .agg(F.count(F.lit(1)).alias("c"))
            .join(per_key, "applicant_id")
        )
        parts.append(
            per_loan_key.withColumn("w", F.col("c") * F.col("a") * F.col("h"))
            .unpivot(["w"], loan_cats, "column_name", "value")
            .select("column_name", "value", "w")
        )
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined.groupBy("column_name", "value").agg(F.sum("w").cast("long").alias("n"))


def codes_from_counts(counts: DataFrame) -> DataFrame:
    """column_name, value, n, code from per-value counts (see ``category_code_table``)."""
    seen = counts.where(F.col("value").isNotNull())
    ranked = seen.withColumn(
        "code",
        (F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())) - 1)
        .cast("int"),
    )
    extra = counts.groupBy("column_name").agg(
        F.count("value").cast("int").alias("code"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n"),
    ).select("column_name", F.lit(None).cast("string").alias("value"), "n", "code")
    return ranked.select("column_name", "value", "n", "code").unionByName(extra)


def label_codes_from_counts(counts: DataFrame, label: str = "risk_label") -> DataFrame:
    order = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def code_columns(codes: DataFrame) -> dict[str, Column]:
    """Column expressions mapping each category column to its code.

    ``codes`` is a (column_name, value, n, code) table.  Its rows, one per
    distinct category value (bounded by the categories, as in any indexer
    model), become literal maps in the plan; a null or unseen value gets the
    column's extra code.
    """
    entries: dict[str, dict] = {}
    extra: dict[str, int] = {}
    for row in codes.collect():
        if row["value"] is None:
            extra[row["column_name"]] = row["code"]
        else:
            entries.setdefault(row["column_name"], {})[row["value"]] = row["code"]
    out = {}
    for column, fallback in extra.items():
        pairs = [F.lit(x) for value, code in sorted(entries.get(column, {}).items()) for x in (value, code)]
        lookup = F.try_element_at(F.create_map(*pairs), F.col(column)) if pairs else F.lit(None)
        out[column] = F.coalesce(lookup, F.lit(fallback)).cast("int")
    return out
