"""How far the model's inputs have moved since it learned from them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions.dates import utc_month
from lendwise.operators import portfolio as pf
from lendwise.operators.distribution import quantile_limits
from lendwise.operators.features import usable_parts
from lendwise.operators.joins import salted_join
from lendwise.plans.sql_parts import USABLE_PORTFOLIO_SQL
from lendwise.schemas import APPLICANT_COLUMNS, CATEGORY_FEATURES, FEATURE_NAMES, HISTORY_COLUMNS, LOAN_COLUMNS, NUMERIC_FEATURES, PORTFOLIO_TABLES
from lendwise.session import job_folder
from lendwise.sources.tables import read_sources

KEY = "applicant_id"

#: Smallest share that a group counts with, so that an empty one has a logarithm.
LEAST_SHARE = 0.0001


def _weighed(rows: DataFrame, names: list[str], baseline: Column, recent: Column) -> DataFrame:
    """feature, value (as a number or as text), baseline and recent rows."""
    own = [c for c in FEATURE_NAMES if c in names]
    number = lambda c: F.lit(None).cast("double") if c in CATEGORY_FEATURES else F.col(c).cast("double")
    text = lambda c: F.col(c) if c in CATEGORY_FEATURES else F.lit(None).cast("string")
    values = F.array(*[F.struct(F.lit(c).alias("feature"), number(c).alias("value"), text(c).alias("text")) for c in own])
    return rows.select(F.inline(values), baseline.alias("baseline"), recent.alias("recent"))


def feature_values(applicants: DataFrame, loans: DataFrame, history: DataFrame, path: str) -> DataFrame:
    """Usable portfolio rows per feature and value, before (``baseline``) and in (``recent``) the latest month of loans.

    Counted without building the portfolio: a loan stands for as many rows as
    its applicant has pairs of records and reports, and a record for as many as
    the applicant has pairs of loans and reports.  Loans are joined to these
    numbers once and written to ``path``.
    """
    a, m, h = usable_parts(applicants, loans, history)
    people = pf.key_counts(a, "records").join(pf.key_counts(h, "reports"), KEY)
    columns = [KEY, "loan_id", *[c for c in FEATURE_NAMES if c in LOAN_COLUMNS], utc_month("applied_at").alias("month")]
    salted_join(m.select(*columns), people, KEY, spread_by=["loan_id"]).write.parquet(path)
    stored = loans.sparkSession.read.parquet(path)

    latest = stored.agg(F.max("month")).first()[0]
    is_recent = F.coalesce(F.col("month") == F.lit(latest), F.lit(False)).cast("long")
    per_key = stored.groupBy(KEY, "records", "reports").agg(F.sum(1 - is_recent).alias("old"), F.sum(is_recent).alias("new"))
    pairs = F.col("records") * F.col("reports")
    parts = [
        _weighed(stored, LOAN_COLUMNS, pairs * (1 - is_recent), pairs * is_recent),
        _weighed(a.join(per_key, KEY), APPLICANT_COLUMNS, F.col("reports") * F.col("old"), F.col("reports") * F.col("new")),
        _weighed(h.join(per_key, KEY), HISTORY_COLUMNS, F.col("records") * F.col("old"), F.col("records") * F.col("new")),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.groupBy("feature", "value", "text").agg(F.sum("baseline").alias("baseline"), F.sum("recent").alias("recent"))


def stability_index(values: DataFrame, path: str, groups: int = 10) -> DataFrame:
    """baseline_rows, recent_rows and the population stability index of every model feature.

    Numbers fall into ``groups`` groups between the baseline's quantiles, texts
    into one per value.  The index sums (r - b) x ln(r / b) over the shares r
    and b of recent and baseline rows in each group.
    """
    numbers = values.where(F.col("feature").isin(NUMERIC_FEATURES))
    limits = quantile_limits(numbers.select("feature", "value", F.col("baseline").alias("n")), groups, path)
    below = F.size(F.filter("limits", lambda limit: limit < F.col("value")))
    grouped = values.join(F.broadcast(limits), "feature", "left").groupBy("feature", "text", below.alias("group"))
    counted = grouped.agg(F.sum("baseline").alias("b"), F.sum("recent").alias("r"))
    totals = counted.groupBy("feature").agg(F.sum("b").alias("baseline_rows"), F.sum("r").alias("recent_rows"))
    share = lambda part, whole: F.greatest(F.try_divide(part, whole), F.lit(LEAST_SHARE))
    b, r = share("b", "baseline_rows"), share("r", "recent_rows")
    index = F.when((F.col("baseline_rows") > 0) & (F.col("recent_rows") > 0), (r - b) * F.log(r / b))
    found = counted.join(F.broadcast(totals), "feature").groupBy("feature", "baseline_rows", "recent_rows").agg(F.sum(index).alias("psi"))
    every = values.sparkSession.createDataFrame([(name,) for name in FEATURE_NAMES], "feature string")
    return every.join(F.broadcast(found), "feature", "left").na.fill(0, ["baseline_rows", "recent_rows"])


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each of the 17 model features has shifted in the latest month of loans."""
    path = job_folder(spark, "feature_drift", uuid.uuid4().hex)
    values = feature_values(*read_sources(spark, folder, *PORTFOLIO_TABLES), f"{path}/loans")
    values.write.parquet(f"{path}/values")
    return stability_index(spark.read.parquet(f"{path}/values"), f"{path}/ranges")


_MONTH = "date_trunc('month', timezone('UTC', applied_at))"
_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, "
    + (f"NULL::DOUBLE AS value, {c} AS text" if c in CATEGORY_FEATURES else f"{c}::DOUBLE AS value, NULL AS text")
    + ", recent FROM p"
    for c in FEATURE_NAMES
)

#: The index by its definition over the joined rows.
FEATURE_DRIFT_SQL = f"""
WITH p AS (SELECT *, {_MONTH} = max({_MONTH}) OVER () AS recent FROM ({USABLE_PORTFOLIO_SQL}) u),
v AS ({_VALUES_SQL}),
d AS (SELECT feature, value, text, count(*) FILTER (NOT recent) AS b, count(*) FILTER (recent) AS r FROM v GROUP BY 1, 2, 3),
c AS (SELECT feature, value, sum(b) OVER (PARTITION BY feature ORDER BY value) AS upto, sum(b) OVER (PARTITION BY feature) AS total
      FROM d WHERE value IS NOT NULL AND b > 0),
l AS (SELECT feature, k, min(value) AS edge FROM c, range(1, 10) t(k) WHERE upto * 10 >= k * total GROUP BY 1, 2),
g AS (SELECT feature, text, (SELECT count(*) FROM l WHERE l.feature = d.feature AND edge < d.value) AS part, b, r FROM d),
n AS (SELECT feature, sum(b) AS b, sum(r) AS r FROM g GROUP BY feature, text, part),
s AS (SELECT feature, sum(b) OVER w AS baseline_rows, sum(r) OVER w AS recent_rows,
      greatest(b / sum(b) OVER w, {LEAST_SHARE}) AS b, greatest(r / sum(r) OVER w, {LEAST_SHARE}) AS r
      FROM n WINDOW w AS (PARTITION BY feature))
SELECT feature, CAST(baseline_rows AS BIGINT), CAST(recent_rows AS BIGINT),
CASE WHEN baseline_rows > 0 AND recent_rows > 0 THEN sum((r - b) * ln(r / b)) END AS psi
FROM s GROUP BY feature, baseline_rows, recent_rows
"""
