"""The loan portfolio: applicants x loans x credit history on applicant_id.

Two ways to use it:

* ``build_portfolio`` materialises one row per matching (applicant row,
  loan row, history row) triple.  Applicants and history are joined first
  (both hold about one row per applicant), so the loan book, the largest
  table, is shuffled once; that join is salted against the pooled account.
* Reports that only aggregate never need the a x m x n fan-out.  The rule
  label depends on the history row alone, so they combine per-applicant
  counts (``key_counts``) and per-history-row labels instead; each input is
  reduced before it is shuffled, and a key holding a third of all loans
  costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lendwise.functions.rules import label_severity, rule_risk_label
from lendwise.operators.joins import salted_join
from lendwise.schemas import APPLICANT_COLUMNS, LOAN_COLUMNS, NUMERIC_FEATURES, PORTFOLIO_COLUMNS

KEY = "applicant_id"


def applicant_profiles(applicants: DataFrame, history: DataFrame, min_rows: int | None = None) -> DataFrame:
    """Every applicant row paired with every history row of the same applicant.

    A hot applicant's rows are spread by their update time (never null), so
    the salt reads one column and the other applicant columns can still be
    pruned from the scan when a query does not need them.
    """
    spread = ["updated_at"] if "updated_at" in applicants.columns else None
    return salted_join(applicants, history, KEY, spread_by=spread, min_rows=min_rows)


def build_portfolio(
    applicants: DataFrame,
    loans: DataFrame,
    history: DataFrame,
    min_rows: int | None = None,
) -> DataFrame:
    """One row per matching (applicant, loan, history) triple, key once.

    Repeated rows in any table multiply; null or unmatched keys give no row.
    ``min_rows`` fixes the row count above which an applicant counts as hot
    (default: more than 1/P of the loans, P = shuffle partitions).
    """
    profiles = applicant_profiles(applicants, history, min_rows)
    joined = salted_join(loans, profiles, KEY, spread_by=["loan_id"], min_rows=min_rows)
    return joined.select(*PORTFOLIO_COLUMNS)


def join_applicant_loans(applicants: DataFrame, loans: DataFrame, min_rows: int | None = None) -> DataFrame:
    """Every applicant row paired with every loan of the same applicant."""
    joined = salted_join(loans, applicants, KEY, spread_by=["loan_id"], min_rows=min_rows)
    return joined.select(*APPLICANT_COLUMNS, *[c for c in LOAN_COLUMNS if c != KEY])


def with_rule_label(df: DataFrame, name: str = "risk_label") -> DataFrame:
    return df.withColumn(name, rule_risk_label())


def missing_feature(columns: list[str] = NUMERIC_FEATURES, types: dict[str, str] | None = None) -> Column:
    """Name of the first feature that is null or NaN, or null when all are usable."""
    tests = []
    for name in columns:
        c = F.col(name)
        bad = c.isNull()
        if types is None or types.get(name) in ("double", "float"):
            bad = bad | F.isnan(c.cast("double"))
        tests.append(F.when(bad, F.lit(name)))
    return F.coalesce(*tests)


def usable_rows(portfolio: DataFrame) -> DataFrame:
    """Rows whose 13 numeric features are all present and not NaN."""
    types = dict(portfolio.dtypes)
    return portfolio.where(missing_feature(types=types).isNull())


def quarantined_rows(portfolio: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows the model cannot use, with the first failing feature's name."""
    types = dict(portfolio.dtypes)
    return portfolio.withColumn(reason, missing_feature(types=types)).where(F.col(reason).isNotNull())


# ---------------------------------------------------------------------------
# Per-applicant building blocks for aggregate reports.


def key_counts(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Rows per non-null applicant_id (and optional extra columns)."""
    return df.where(F.col(KEY).isNotNull()).groupBy(KEY, *by).agg(F.count(F.lit(1)).alias(name))


def labelled_history(history: DataFrame) -> DataFrame:
    """History rows with their rule label and its severity (3 = HIGH)."""
    return (
        history.where(F.col(KEY).isNotNull())
        .withColumn("risk_label", rule_risk_label())
        .withColumn("severity", label_severity("risk_label"))
    )


def portfolio_keys(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """applicant_id with a (applicant rows), m (loans) and n (history rows), for keys in all three."""
    return (
        key_counts(applicants, "a")
        .join(key_counts(loans, "m"), KEY)
        .join(key_counts(history, "n"), KEY)
    )


def worst_label_by_key(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """The worst rule label over each portfolio applicant's rows.

    Every loan of an applicant is paired with every history row, so the
    worst label of any of the applicant's (or of one loan's) portfolio rows
    is the worst label among the applicant's history rows.
    """
    present = key_counts(applicants, "a").join(key_counts(loans, "m"), KEY).select(KEY)
    worst = labelled_history(history).groupBy(KEY).agg(F.max("severity").alias("severity"))
    return worst.join(present, KEY)


def label_weights(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """applicant_id, risk_label and w: the portfolio rows per loan carrying that label.

    ``w`` = (applicant rows) x (history rows with that label); multiplying by a
    loan count gives portfolio row counts without building the rows.
    """
    per_label = labelled_history(history).groupBy(KEY, "risk_label").agg(F.count(F.lit(1)).alias("h"))
    return (
        per_label.join(key_counts(applicants, "a"), KEY)
        .select(KEY, "risk_label", (F.col("a") * F.col("h")).alias("w"))
    )
