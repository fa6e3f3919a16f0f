"""Whole batch jobs: land the sources, score the portfolio, publish the warehouse.

* ``land_sources`` copies the three portfolio tables whole into CSV snapshot
  folders (one per table, replaced on every run).
* ``run_scoring_job`` reads landed snapshots with declared schemas, joins
  and labels the portfolio, quarantines rows the model cannot use, fits the
  forest on about 80% of the rest, evaluates it on the other 20%, scores
  every usable row, writes the reports and the 14-column results export,
  and saves the fitted model.
* ``publish_fact_table`` / ``publish_star_schema`` load the results into
  the ``loan_dw`` warehouse, replacing contents in one step.
* ``run_daily_refresh`` chains them for one run date; every output of a run
  date is replaced on rerun, and the fact table is only switched to the new
  rows after every earlier step has succeeded.

The ``(spark, folder)`` functions at the end run these jobs over the tables
in ``folder`` with outputs below the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from lendwise.functions.rules import rule_risk_label
from lendwise.functions.scorecard import with_scorecard
from lendwise.operators import portfolio as pf
from lendwise.operators.features import TEST, TRAIN, with_split
from lendwise.operators.forest import DEFAULT_FOREST, ForestSettings, fit_risk_model, load_risk_model, save_risk_model, score
from lendwise.plans.data_quality import null_profile_columns, profile_rows, validate_profile
from lendwise.plans.model_reports import accuracy_of, summary_by
from lendwise.plans.scorecard_reports import SCORED_FORM_COLUMNS, SCORED_FORM_TABLE_SQL, band_counts, default_rate_of
from lendwise.plans.sql_parts import USABLE_PORTFOLIO_SQL
from lendwise.schemas import CATEGORY_FEATURES, PORTFOLIO_TABLES, RESULT_COLUMNS, RESULT_SCHEMA, SOURCE_SCHEMAS
from lendwise.session import job_folder, run_together
from lendwise.sources import csv_snapshots as csv
from lendwise.sources import warehouse as wh
from lendwise.sources.tables import COMPACT, contents_tag, path_exists, read_table

log = logging.getLogger(__name__)

WAREHOUSE_DB = "loan_dw"
FACT_TABLE = "fact_loan_risk"

#: Table property that tells which source tables the fact rows come from.
SOURCE_PROPERTY = "lendwise.source"


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


# ---------------------------------------------------------------------------
# Landing


def land_sources(
    spark: SparkSession, sources: dict[str, DataFrame], landing_root: str
) -> DataFrame:
    """Write each source whole to ``<landing_root>/<table>`` and count its rows.

    Rows are counted by an observation on the write itself, so the count is
    the number of data lines written, in the same pass and consistent even
    when the source changes between reads.  Any read or write error
    propagates and fails the run.
    """

    def land(name: str) -> tuple[str, int]:
        written = Observation(f"landed_{name}")
        csv.write_snapshot(sources[name].observe(written, F.count(F.lit(1)).alias("rows")), f"{landing_root}/{name}")
        rows = int(written.get["rows"])
        log.info("landed %s: %d rows", name, rows)
        return name, rows

    counts = run_together(spark, *[partial(land, name) for name in sources])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_landed(spark: SparkSession, landing_root: str) -> dict[str, DataFrame]:
    return {name: csv.read_snapshot(spark, f"{landing_root}/{name}", SOURCE_SCHEMAS[name]) for name in PORTFOLIO_TABLES}


# ---------------------------------------------------------------------------
# Scoring job


@dataclass
class ScoringRun:
    """What one scoring run produced."""

    results_path: str
    scored_path: str
    model_path: str
    quarantine_path: str
    reports_path: str
    row_counts: dict[str, int] = field(default_factory=dict)
    accuracy_pct: float | None = None
    labels: list[str] = field(default_factory=list)


def run_scoring_job(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ScoringRun:
    """Score the landed portfolio; outputs go below ``output_root`` (replaced on rerun)."""
    run = ScoringRun(
        results_path=f"{output_root}/results",
        scored_path=f"{output_root}/scored",
        model_path=f"{output_root}/model",
        quarantine_path=f"{output_root}/quarantine",
        reports_path=f"{output_root}/reports",
    )
    # Parse the landed CSV once into typed Parquet; every later pass reads
    # only the columns it needs from there instead of re-parsing text.  The
    # null profile is observed on that same write.
    landed = read_landed(spark, landing_root)

    def stage(name: str) -> list:
        observed = Observation(f"profile_{name}")
        landed[name].observe(observed, *null_profile_columns(landed[name])).write.mode("overwrite").options(
            **COMPACT
        ).parquet(f"{output_root}/staged/{name}")
        return profile_rows(name, landed[name], observed.get)

    profile = sum(run_together(spark, *[partial(stage, name) for name in landed]), [])
    applicants, loans, history = (
        spark.read.schema(SOURCE_SCHEMAS[n]).parquet(f"{output_root}/staged/{n}") for n in PORTFOLIO_TABLES
    )
    validate_profile(profile)
    for row in profile:
        run.row_counts[row["table_name"]] = row["rows"]

    # The labelled portfolio is built (one shuffle of the loan book) and
    # written once; quarantine, training and scoring all read it back.
    portfolio_path = f"{output_root}/portfolio"
    joined = Observation("portfolio_rows")
    (
        pf.build_portfolio(applicants, loans, history)
        .withColumn("risk_label", rule_risk_label())
        .withColumn("reason", pf.missing_feature(types=dict(loans.dtypes + applicants.dtypes + history.dtypes)))
        .observe(joined, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**COMPACT)
        .parquet(portfolio_path)
    )
    run.row_counts["portfolio"] = int(joined.get["rows"])
    log.info("row counts: %s", run.row_counts)
    portfolio = spark.read.parquet(portfolio_path)
    unusable = portfolio.where(F.col("reason").isNotNull())
    usable = with_split(portfolio.where(F.col("reason").isNull()).drop("reason"), seed=settings.seed)
    # The training rows are read from the stored portfolio table.
    fitted, _ = run_together(
        spark,
        lambda: fit_risk_model(usable.where(F.col("split") == TRAIN), replace(settings, stored_input=True)),
        lambda: unusable.write.mode("overwrite").options(**COMPACT).parquet(run.quarantine_path),
    )
    run.labels = fitted.labels

    # The scored rows are written once to the output folder and every report
    # reads them back: this cuts the lineage (join, split, forest) so a lost
    # executor costs a re-read, not a re-join, and nothing is held in memory.
    rows = score(fitted, usable).drop("features", "probability", "rawPrediction", *CATEGORY_FEATURES.values())
    run_together(
        spark,
        lambda: rows.write.mode("overwrite").options(**COMPACT).parquet(run.scored_path),
        lambda: save_risk_model(fitted, run.model_path),
    )
    scored = spark.read.parquet(run.scored_path)
    reports = {
        "row_counts": spark.createDataFrame(list(run.row_counts.items()), "table_name string, row_count bigint"),
        "rule_distribution": portfolio.groupBy("risk_label").agg(F.count(F.lit(1)).alias("n")),
        "prediction_sample": scored.select(
            "loan_id", "applicant_name", "age", "income", "credit_score", "loan_amount", "loan_purpose",
            "previous_defaults", "debt_to_income_ratio", "risk_label", "predicted_risk",
        ).orderBy("loan_id", "applicant_name").limit(20),
        "high_risk": scored.where(F.col("predicted_risk") == "HIGH").select(
            "applicant_name", "income", "credit_score", "previous_defaults", "loan_amount", "state"
        ),
        "by_state": summary_by(scored, "state"),
        "by_purpose": summary_by(scored, "loan_purpose"),
    }

    def write_report(name: str, report: DataFrame) -> None:
        # Summaries are a few rows and go to one file; the high-risk list
        # grows with the portfolio and keeps its partitions.
        csv.write_snapshot(report if name == "high_risk" else report.coalesce(1), f"{run.reports_path}/{name}")

    def report_accuracy() -> float | None:
        accuracy = accuracy_of(scored.where(F.col("split") == TEST)).first()
        write_report("accuracy", spark.createDataFrame([accuracy], "test_rows bigint, accuracy_pct double"))
        return accuracy["accuracy_pct"]

    _, run.accuracy_pct, *_ = run_together(
        spark,
        lambda: csv.write_snapshot(scored.select(*RESULT_COLUMNS), run.results_path),
        report_accuracy,
        *[partial(write_report, name, report) for name, report in reports.items()],
    )
    log.info("holdout accuracy: %s%%", run.accuracy_pct)
    return run


def scored_results(spark: SparkSession, run: ScoringRun) -> DataFrame:
    """The rows of the export, read from the typed copy instead of from text."""
    return spark.read.parquet(run.scored_path).select(*RESULT_COLUMNS)


def read_results(spark: SparkSession, results_path: str) -> DataFrame:
    """The exported 14-column results with their declared types."""
    return csv.read_snapshot(spark, results_path, RESULT_SCHEMA)


# ---------------------------------------------------------------------------
# Warehouse


def publish_fact_table(spark: SparkSession, results: DataFrame, warehouse_root: str, source: str = "") -> DataFrame:
    """Replace ``loan_dw.fact_loan_risk`` with ``results``; return it as read by name.

    ``source`` names the contents of the tables that the results come from.
    """
    wh.publish_table(spark, results, WAREHOUSE_DB, FACT_TABLE, warehouse_root)
    wh.set_table_property(spark, WAREHOUSE_DB, FACT_TABLE, SOURCE_PROPERTY, source)
    return wh.read_table(spark, WAREHOUSE_DB, FACT_TABLE)


APPLICANT_DIMENSION = ["applicant_id", "applicant_name", "age", "gender", "income", "employment_type"]
FACT_MEASURES = ["credit_score", "loan_amount", "previous_defaults", "debt_to_income_ratio", "risk_label", "predicted_risk"]


def dimension_key(*columns: str) -> F.Column:
    """A 256-bit key of a combination of values; nulls and text are kept exactly."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def dimension_rows(results: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each combination of values once, with its key, which is worked out per combination and never shuffled."""
    return results.select(*columns).distinct().select(dimension_key(*columns).alias(key), *columns)


def publish_star_schema(spark: SparkSession, results: DataFrame, warehouse_root: str) -> dict[str, str]:
    """Split results into a fact table and applicant, state and purpose dimensions.

    Keys are hashes of the dimension values, so the fact rows get their keys
    in the same pass that projects them: no join is needed to load, and
    joining the fact to its dimensions gives the results back exactly.
    """
    keys = {"applicant_key": APPLICANT_DIMENSION, "state_key": ["state"], "purpose_key": ["loan_purpose"]}
    tables = {f"dim_{key.removesuffix('_key')}": dimension_rows(results, key, columns) for key, columns in keys.items()}
    tables["fact_loan_risk_star"] = results.select(
        *[dimension_key(*columns).alias(key) for key, columns in keys.items()], *FACT_MEASURES
    )
    return {name: wh.publish_table(spark, df, WAREHOUSE_DB, name, warehouse_root) for name, df in tables.items()}


def star_schema_rows(spark: SparkSession) -> DataFrame:
    """The fact table joined back to its dimensions, in the results' column order."""
    fact = wh.read_table(spark, WAREHOUSE_DB, "fact_loan_risk_star")
    joined = (
        fact.join(wh.read_table(spark, WAREHOUSE_DB, "dim_applicant"), "applicant_key")
        .join(wh.read_table(spark, WAREHOUSE_DB, "dim_state"), "state_key")
        .join(wh.read_table(spark, WAREHOUSE_DB, "dim_purpose"), "purpose_key")
    )
    return joined.select(*RESULT_COLUMNS)


def warehouse_risk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published fact rows per predicted risk; they are published first unless they come from these tables."""
    published = wh.table_property(spark, WAREHOUSE_DB, FACT_TABLE, SOURCE_PROPERTY)
    if published != contents_tag(spark, folder, *PORTFOLIO_TABLES):
        warehouse_fact_load(spark, folder)
    return predicted_risk_counts(spark)


def predicted_risk_counts(spark: SparkSession) -> DataFrame:
    """Fact rows per predicted risk, queried by database and table name."""
    return spark.sql(
        f"SELECT predicted_risk, count(*) AS n FROM `{WAREHOUSE_DB}`.`{FACT_TABLE}` GROUP BY predicted_risk"
    )


# ---------------------------------------------------------------------------
# Daily refresh


def run_daily_refresh(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    run_date: dt.date,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Land, score, publish and count for one run date.

    Outputs of the run date live under ``<root>/run_date=<date>`` and are
    replaced on rerun; the fact table switches to the new rows only once
    scoring and export have succeeded, so a failure leaves it untouched.
    """
    day = f"{root}/run_date={run_date.isoformat()}"
    land_sources(spark, sources, f"{day}/landing")
    run = run_scoring_job(spark, f"{day}/landing", f"{day}/scoring", settings)
    publish_fact_table(spark, scored_results(spark, run), f"{root}/warehouse")
    return predicted_risk_counts(spark)


# ---------------------------------------------------------------------------
# Application scorecard job


def run_application_scorecard_job(spark: SparkSession, forms: DataFrame, output_root: str) -> dict[str, DataFrame]:
    """Score every form, export the 23-column table as CSV and write the band reports."""
    scored = with_scorecard(forms).select(*SCORED_FORM_COLUMNS)
    export = f"{output_root}/export"
    csv.write_snapshot(scored, export)
    exported = csv.read_snapshot(spark, export, scored.schema)
    reports = {
        "row_count": exported.agg(F.count(F.lit(1)).alias("rows")),
        "band_counts": band_counts(exported),
        "default_rate": default_rate_of(exported),
    }
    for name, report in reports.items():
        csv.write_snapshot(report.coalesce(1), f"{output_root}/reports/{name}")
        log.info("%s: %s", name, [tuple(r) for r in report.collect()])
    return {"export": exported, **reports}


# ---------------------------------------------------------------------------
# Queries over a folder of source tables


def _portfolio_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in PORTFOLIO_TABLES}


def source_snapshot_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three portfolio tables as CSV snapshots and report their row counts."""
    landing = job_folder(spark, "landing", _tag(folder))
    return land_sources(spark, _portfolio_sources(spark, folder), landing)


SOURCE_SNAPSHOT_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in PORTFOLIO_TABLES
)


def _scoring_run(spark: SparkSession, folder: str) -> ScoringRun:
    root = job_folder(spark, "scoring", _tag(folder))
    land_sources(spark, _portfolio_sources(spark, folder), f"{root}/landing")
    return run_scoring_job(spark, f"{root}/landing", f"{root}/output")


def loan_risk_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scoring run; returns the exported 14-column results."""
    return read_results(spark, _scoring_run(spark, folder).results_path)


def warehouse_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Score, then publish the results as loan_dw.fact_loan_risk; returns the table read by name."""
    source = contents_tag(spark, folder, *PORTFOLIO_TABLES)
    results = scored_results(spark, _scoring_run(spark, folder))
    return publish_fact_table(spark, results, job_folder(spark, "warehouse"), source)


def warehouse_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Score, then publish the star schema; returns the applicant dimension."""
    results = scored_results(spark, _scoring_run(spark, folder))
    publish_star_schema(spark, results, job_folder(spark, "warehouse"))
    return wh.read_table(spark, WAREHOUSE_DB, "dim_applicant").select(*APPLICANT_DIMENSION)


WAREHOUSE_STAR_SCHEMA_SQL = f"SELECT DISTINCT {', '.join(APPLICANT_DIMENSION)} FROM ({USABLE_PORTFOLIO_SQL}) u"


def daily_risk_refresh(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """One daily full refresh; returns fact rows per predicted risk."""
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    root = job_folder(spark, "daily", _tag(folder))
    return run_daily_refresh(spark, _portfolio_sources(spark, folder), root, run_date)


def saved_scoring_model(spark: SparkSession, folder: str):
    """The model the scoring job saved for these tables (the job runs first if none is saved)."""
    root = job_folder(spark, "scoring", _tag(folder))
    if not path_exists(spark, f"{root}/output/model"):
        return load_risk_model(_scoring_run(spark, folder).model_path)
    return load_risk_model(f"{root}/output/model")


def score_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Score the portfolio with the saved scoring-job model, never retraining.

    The model saved by the scoring job for these tables is loaded (the job is
    run once first if no model has been saved yet).  Rows with a null or NaN
    numeric feature are quarantined; the rest are scored without reading a
    risk label and written to the output folder.
    """
    fitted = saved_scoring_model(spark, folder)
    sources = _portfolio_sources(spark, folder)
    portfolio = pf.build_portfolio(*(sources[n] for n in PORTFOLIO_TABLES))
    out = f"{job_folder(spark, 'new_scores', _tag(folder))}"
    portfolio.write.mode("overwrite").options(**COMPACT).parquet(f"{out}/portfolio")
    portfolio = spark.read.parquet(f"{out}/portfolio")
    pf.quarantined_rows(portfolio).write.mode("overwrite").options(**COMPACT).parquet(f"{out}/quarantine")
    scored = score(fitted, pf.usable_rows(portfolio)).select("loan_id", "applicant_id", "predicted_risk")
    scored.write.mode("overwrite").options(**COMPACT).parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def application_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every application form and export it; returns the exported 23 columns."""
    forms = read_table(spark, folder, "loan_applications")
    out = job_folder(spark, "application_scorecard", _tag(folder))
    return run_application_scorecard_job(spark, forms, out)["export"]


APPLICATION_SCORECARD_JOB_SQL = SCORED_FORM_TABLE_SQL
