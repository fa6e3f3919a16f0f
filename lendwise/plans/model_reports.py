"""Model inputs, the forest, and the reports built on its predictions.

The usable portfolio (no null or NaN numeric feature) is split 80/20 by a
seeded row hash; the forest is fitted on the training side
(``operators.forest``) and scores the test side or every usable row.
The usable portfolio and the forest are stored and serve all reports until a
source file changes; training and scoring read the columns they need from there.  Scoring is a narrow per-row
transform, so the only other shuffles are the layout of the training rows and
the small per-group counts of the reports.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.functions.ratios import percent_half_even
from lendwise.functions.rules import HIGH, fixed_order_risk, label_severity, rule_risk_label, severity_label
from lendwise.functions.text import canonical_text
from lendwise.operators import portfolio as pf
from lendwise.operators.features import (
    TEST,
    TRAIN,
    code_columns,
    codes_from_counts,
    label_codes_from_counts,
    usable_category_counts,
    usable_label_counts,
    with_split,
)
from lendwise.operators.forest import (
    DEFAULT_FOREST,
    FittedRiskModel,
    ForestSettings,
    fit_risk_model,
    load_risk_model,
    save_risk_model,
    score,
    scored_as,
)
from lendwise.plans.sql_parts import USABLE_PORTFOLIO_SQL
from lendwise.schemas import CATEGORY_FEATURES, FEATURE_NAMES, NUMERIC_FEATURES, PORTFOLIO_TABLES
from lendwise.session import job_folder, shuffle_partitions
from lendwise.sources.register import made_once
from lendwise.sources.tables import COMPACT, contents_tag, read_sources

KEY = "applicant_id"


def labelled_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    applicants, loans, history = read_sources(spark, folder, "loan_applicants", "loan_details", "loan_history")
    return pf.build_portfolio(applicants, loans, history).withColumn("risk_label", rule_risk_label())


def usable_portfolio(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Usable labelled portfolio rows, each tagged with its side of the 80/20 split."""
    return with_split(pf.usable_rows(labelled_portfolio(spark, folder)), seed=seed)


def stored_usable_portfolio(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """``usable_portfolio`` as a stored table, joined and written once while the source files stay the same."""
    name = f"usable {contents_tag(spark, folder, *PORTFOLIO_TABLES)} {seed}"
    write = lambda path: usable_portfolio(spark, folder, seed).write.options(**COMPACT).parquet(path)
    return spark.read.parquet(made_once(spark, job_folder(spark, "forests"), name, write))


def train_forest(spark: SparkSession, folder: str, settings: ForestSettings = DEFAULT_FOREST):
    """(stored usable rows with split, model fitted on the training side).

    The model is kept and loaded again while the source files, the settings and
    the number of partitions, which bootstrap sampling depends on, stay the same.
    """
    usable = stored_usable_portfolio(spark, folder, settings.seed)
    settings = replace(settings, stored_input=True)

    def fit(path: str) -> None:
        save_risk_model(fit_risk_model(usable.where(F.col("split") == TRAIN), settings), path)

    name = f"forest {contents_tag(spark, folder, *PORTFOLIO_TABLES)} {settings} {shuffle_partitions(spark)}"
    return usable, load_risk_model(made_once(spark, job_folder(spark, "forests"), name, fit))


def model_folder(spark: SparkSession, folder: str, name: str = "risk_model") -> str:
    """A stable place for a model trained on the tables in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return job_folder(spark, "models", f"{name}-{tag}")


# ---------------------------------------------------------------------------
# Codes and vectors


def _portfolio_sources(spark: SparkSession, folder: str):
    return read_sources(spark, folder, "loan_applicants", "loan_details", "loan_history")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency codes of gender, employment_type, education and loan_purpose over usable rows.

    Counted from per-applicant counts, without building the portfolio rows.
    """
    return codes_from_counts(usable_category_counts(*_portfolio_sources(spark, folder)))


_CATEGORY_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM u" for c in CATEGORY_FEATURES
)
_CODES_SQL = (
    f"u AS ({USABLE_PORTFOLIO_SQL}), v AS ({_CATEGORY_VALUES_SQL}), "
    "c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2), "
    "codes AS (SELECT column_name, value, n, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, value) - 1 AS INTEGER) AS code FROM c), "
    "extra AS (SELECT column_name, CAST(NULL AS VARCHAR) AS value, count(*) FILTER (WHERE value IS NULL) AS n, "
    "CAST(count(DISTINCT value) AS INTEGER) AS code FROM v GROUP BY column_name)"
)
CATEGORY_CODES_SQL = (
    f"WITH {_CODES_SQL} SELECT column_name, value, CAST(n AS BIGINT) AS n, code FROM codes "
    "UNION ALL SELECT column_name, value, CAST(n AS BIGINT), code FROM extra"
)


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Rule labels coded by frequency over usable rows: the model's class numbers.

    Counted from per-applicant counts, without building the portfolio rows.
    """
    counts = usable_label_counts(*_portfolio_sources(spark, folder))
    return label_codes_from_counts(counts).select("risk_label", "n", "code")


LABEL_CODES_SQL = (
    "SELECT risk_label, CAST(count(*) AS BIGINT) AS n, "
    "CAST(row_number() OVER (ORDER BY count(*) DESC, risk_label) - 1 AS INTEGER) AS code "
    f"FROM ({USABLE_PORTFOLIO_SQL}) u GROUP BY risk_label"
)


def decode_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Class number -> risk name by the fitted label order, beside the fixed-order reading."""
    codes = label_codes(spark, folder)
    return codes.select(
        "code", F.col("risk_label").alias("predicted_risk"), fixed_order_risk("code").alias("fixed_order_risk")
    )


DECODE_PREDICTION_SQL = (
    "SELECT code, risk_label AS predicted_risk, CASE code WHEN 0 THEN 'LOW' WHEN 1 THEN 'MEDIUM' ELSE 'HIGH' END "
    f"AS fixed_order_risk FROM ({LABEL_CODES_SQL}) l"
)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 model features of every usable row as an array of doubles.

    Category codes come from per-applicant counts (``category_codes``), so
    the portfolio rows are built once, for the vectors themselves.
    """
    applicants, loans, history = _portfolio_sources(spark, folder)
    coding = code_columns(codes_from_counts(usable_category_counts(applicants, loans, history)))
    usable = pf.usable_rows(pf.build_portfolio(applicants, loans, history))
    features = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [
        coding[c].cast("double") for c in CATEGORY_FEATURES
    ]
    return usable.select("loan_id", KEY, F.array(*features).alias("features"))


FEATURE_VECTORS_SQL = (
    f"WITH {_CODES_SQL} SELECT loan_id, applicant_id, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_FEATURES)
    + ", "
    + ", ".join(
        f"CAST(coalesce((SELECT code FROM codes WHERE column_name = '{c}' AND value = u.{c}), "
        f"(SELECT code FROM extra WHERE column_name = '{c}')) AS DOUBLE)"
        for c in CATEGORY_FEATURES
    )
    + "] AS features FROM u"
)


# ---------------------------------------------------------------------------
# Split


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row tagged 'train' or 'test' (about 80/20, seed 42)."""
    return usable_portfolio(spark, folder).select("loan_id", KEY, "split")


def split_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test row counts of the split."""
    return usable_portfolio(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------------------
# Fitting


def forest_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 20-tree forest on the training rows, save it, and describe it."""
    _, fitted = train_forest(spark, folder)
    save_risk_model(fitted, model_folder(spark, folder, "forest"))
    return spark.createDataFrame(
        [(fitted.num_trees, fitted.num_features, fitted.num_classes)],
        "num_trees int, num_features int, num_classes int",
    )


def describe_model(spark: SparkSession, fitted: FittedRiskModel) -> DataFrame:
    """One row per fitted stage: position, stage class and what it learned."""
    categories, assembler, forest, decode = fitted.model.stages
    rows = [
        (0, type(categories).__name__, "; ".join(
            f"{c}: {len(v)} values" for c, v in zip(CATEGORY_FEATURES, categories.labelsArray)
        )),
        (1, "StringIndexerModel", "risk_label order: " + ", ".join(fitted.labels)),
        (2, type(assembler).__name__, f"{len(assembler.getInputCols())} features"),
        (3, type(forest).__name__, f"{fitted.num_trees} trees, {fitted.num_classes} classes, depth {forest.getMaxDepth()}"),
        (4, type(decode).__name__, "predicted_risk from " + ", ".join(fitted.labels)),
    ]
    return spark.createDataFrame(rows, "position int, stage string, learned string")


def risk_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all stages in order on training rows as one reusable model; save and describe it."""
    _, fitted = train_forest(spark, folder)
    save_risk_model(fitted, model_folder(spark, folder))
    return describe_model(spark, fitted)


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity-based importance of each of the 17 features (sums to 1)."""
    _, fitted = train_forest(spark, folder)
    values = fitted.feature_importances()
    total = sum(values) or 1.0
    rows = [(i, FEATURE_NAMES[i], float(v) / total) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


# ---------------------------------------------------------------------------
# Predictions


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    usable, fitted = train_forest(spark, folder)
    return score(fitted, usable.where(F.col("split") == TEST))


def portfolio_scores(spark: SparkSession, folder: str) -> DataFrame:
    usable, fitted = train_forest(spark, folder)
    return score(fitted, usable)


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with the predicted risk and class probabilities beside the rule label."""
    return holdout_scores(spark, folder).select(
        "loan_id", KEY, "risk_label", "predicted_risk", "prob_high", "prob_medium", "prob_low"
    )


def accuracy_of(scored: DataFrame) -> DataFrame:
    """test_rows and accuracy_pct (2 places, half to even) of decoded predictions."""
    agree = F.count(F.when(F.col("predicted_risk") == F.col("risk_label"), 1))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), agree.alias("_agree")).select(
        "test_rows", percent_half_even(F.col("_agree"), F.col("test_rows"), 2).alias("accuracy_pct")
    )


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of test rows whose predicted class equals the rule label, in percent."""
    return accuracy_of(holdout_scores(spark, folder))


def holdout_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per (rule label, predicted risk)."""
    return holdout_scores(spark, folder).groupBy("risk_label", "predicted_risk").agg(F.count(F.lit(1)).alias("n"))


def portfolio_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row (training rows included) with class number and name."""
    return portfolio_scores(spark, folder).select("loan_id", KEY, "risk_label", "prediction", "predicted_risk")


def prediction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key facts of each scored row with the rule label beside the predicted risk."""
    return portfolio_scores(spark, folder).select(
        "applicant_name", "age", "income", "credit_score", "loan_amount", "loan_purpose",
        "previous_defaults", "debt_to_income_ratio", "risk_label", "predicted_risk",
    )


def high_risk_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows predicted HIGH: name, income, score, defaults, amount and state."""
    usable, fitted = train_forest(spark, folder)
    return scored_as(fitted, score(fitted, usable), HIGH).select(
        "applicant_name", "income", "credit_score", "previous_defaults", "loan_amount", "state"
    )


def summary_by(scored: DataFrame, dimension: str) -> DataFrame:
    """Rows per dimension value and predicted risk, ordered by the dimension (nulls first)."""
    return (
        scored.groupBy(dimension, "predicted_risk")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col(dimension).asc_nulls_first(), F.col("predicted_risk").asc())
    )


def risk_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per state and predicted risk."""
    return summary_by(portfolio_scores(spark, folder), "state")


def risk_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per loan purpose and predicted risk."""
    return summary_by(portfolio_scores(spark, folder), "loan_purpose")


def rule_vs_prediction_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, how often the forest agrees with the rule label."""
    scored = portfolio_scores(spark, folder)
    agree = F.count(F.when(F.col("predicted_risk") == F.col("risk_label"), 1))
    return (
        scored.groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), agree.alias("agree"))
        .withColumn("agree_pct", percent_half_even(F.col("agree"), F.col("rows"), 2))
    )


def loans_at_worst_prediction(scored: DataFrame) -> DataFrame:
    """Each loan once: its worst predicted risk, its amount and its first state name in upper case."""
    return (
        scored.groupBy("loan_id")
        .agg(
            F.max(label_severity("predicted_risk")).alias("severity"),
            F.first("loan_amount").alias("loan_amount"),
            F.min(canonical_text("state")).alias("state"),
        )
        .withColumn("predicted_risk", severity_label("severity"))
    )


def _exposure(loans: DataFrame, *by: str) -> DataFrame:
    amount = F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("long")
    return loans.groupBy(*by).agg(F.count(F.lit(1)).alias("loans"), amount.alias("amount"))


def predicted_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans and amount per predicted risk, each loan at its worst prediction."""
    return _exposure(loans_at_worst_prediction(portfolio_scores(spark, folder)), "predicted_risk")


def exposure_by_predicted_band_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans and amount per state and predicted risk, for regional concentration reviews."""
    return _exposure(loans_at_worst_prediction(portfolio_scores(spark, folder)), "state", "predicted_risk")
