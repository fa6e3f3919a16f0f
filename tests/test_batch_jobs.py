"""Landing, scoring, warehouse and daily-refresh jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.plans import batch_jobs as b
from lendwise.plans import portfolio_reports as q
from lendwise.schemas import PORTFOLIO_TABLES, SOURCE_SCHEMAS
from lendwise.sources import csv_snapshots as csv
from lendwise.sources import warehouse as wh
from lendwise.sources.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.001"


def test_landing_round_trip_and_replace(spark, tables_root, scratch_dir):
    folder = f"{tables_root}/odd"
    sources = {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}
    first = {r["table_name"]: r["row_count"] for r in b.land_sources(spark, sources, scratch_dir).collect()}
    second = {r["table_name"]: r["row_count"] for r in b.land_sources(spark, sources, scratch_dir).collect()}
    assert first == second
    for name, src in sources.items():
        back = csv.read_snapshot(spark, f"{scratch_dir}/{name}", SOURCE_SCHEMAS[name])
        assert back.count() == first[name] == src.count()
        assert src.exceptAll(back).count() == 0 and back.exceptAll(src).count() == 0


def test_snapshot_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows with text that CSV easily damages.
    rows = [
        (1, "  padded  ", None),
        (2, "", "x"),
        (3, 'comma, "quote"', "line\nbreak"),
        (4, "naïve ünïcode", "\\back\\slash"),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    csv.write_snapshot(df, f"{scratch_dir}/t")
    back = csv.read_snapshot(spark, f"{scratch_dir}/t", df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_quarantine_matches_sql(spark, tables_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{tables_root}/{scale}"
        got = rows_of_spark(q.portfolio_quarantine(spark, folder))
        assert_same_rows(got, rows_of_sql(duck(folder), q.PORTFOLIO_QUARANTINE_SQL))


def test_landing_counts_match_sql(spark, folder):
    got = rows_of_spark(b.source_snapshot_landing(spark, folder))
    assert_same_rows(got, rows_of_sql(duck(folder), b.SOURCE_SNAPSHOT_LANDING_SQL))


def test_application_scorecard_job_matches_sql(spark, tables_root):
    folder = f"{tables_root}/odd"
    got = rows_of_spark(b.application_scorecard_job(spark, folder))
    assert_same_rows(got, rows_of_sql(duck(folder), b.APPLICATION_SCORECARD_JOB_SQL))


def test_scoring_job_and_warehouse(spark, folder):
    results = b.loan_risk_scoring_job(spark, folder)
    usable = rows_of_sql(duck(folder), f"SELECT count(*) FROM ({b.USABLE_PORTFOLIO_SQL}) u")[0][0]
    assert results.count() == usable
    assert results.columns == b.RESULT_COLUMNS
    assert results.where(~F.col("predicted_risk").isin("HIGH", "MEDIUM", "LOW")).count() == 0

    counts = {r["predicted_risk"]: r["n"] for r in b.warehouse_risk_counts(spark, folder).collect()}
    assert sum(counts.values()) == usable
    fact = b.warehouse_fact_load(spark, folder)
    again = b.warehouse_fact_load(spark, folder)
    assert again.count() == usable
    assert fact.schema == results.schema

    dim = b.warehouse_star_schema(spark, folder)
    assert_same_rows(rows_of_spark(dim), rows_of_sql(duck(folder), b.WAREHOUSE_STAR_SCHEMA_SQL))
    rebuilt = b.star_schema_rows(spark)
    exported = b.read_results(spark, b.job_folder(spark, "scoring", b._tag(folder)) + "/output/results")
    assert rebuilt.exceptAll(exported).count() == 0 and exported.exceptAll(rebuilt).count() == 0


def test_publish_is_atomic_on_failure(spark, scratch_dir):
    good = spark.range(3).withColumnRenamed("id", "x")
    wh.publish_table(spark, good, "atomic_db", "t", scratch_dir)
    bad = spark.range(5).withColumn("x", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        wh.publish_table(spark, bad.select("x"), "atomic_db", "t", scratch_dir)
    assert spark.table("atomic_db.t").count() == 3


def test_daily_refresh_rerun_keeps_one_copy(spark, folder):
    day = dt.date(2026, 7, 1)
    first = {r["predicted_risk"]: r["n"] for r in b.daily_risk_refresh(spark, folder, day).collect()}
    second = {r["predicted_risk"]: r["n"] for r in b.daily_risk_refresh(spark, folder, day).collect()}
    usable = rows_of_sql(duck(folder), f"SELECT count(*) FROM ({b.USABLE_PORTFOLIO_SQL}) u")[0][0]
    assert sum(first.values()) == sum(second.values()) == usable
    assert first == second


def test_score_new_applicants_uses_saved_model(spark, folder):
    scored = sorted(map(tuple, b.score_new_applicants(spark, folder).collect()))
    usable = rows_of_sql(duck(folder), f"SELECT count(*) FROM ({b.USABLE_PORTFOLIO_SQL}) u")[0][0]
    assert len(scored) == usable
    again = sorted(map(tuple, b.score_new_applicants(spark, folder).collect()))
    assert scored == again


def test_scoring_run_reports_counts(spark, tables_root, scratch_dir):
    folder = f"{tables_root}/sf0.001"
    sources = {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}
    b.land_sources(spark, sources, f"{scratch_dir}/landing")
    run = b.run_scoring_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    con = duck(folder)
    assert run.row_counts["portfolio"] == rows_of_sql(con, q.PORTFOLIO_ROW_COUNT_SQL)[0][0]
    for name in PORTFOLIO_TABLES:
        assert run.row_counts[name] == rows_of_sql(con, f"SELECT count(*) FROM {name}")[0][0]
    assert 0 <= run.accuracy_pct <= 100
    assert set(run.labels) <= {"HIGH", "MEDIUM", "LOW"}


def test_scoring_runs_are_reproducible(spark, tables_root, scratch_dir):
    folder = f"{tables_root}/sf0.001"
    sources = {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}
    b.land_sources(spark, sources, f"{scratch_dir}/landing")
    first = b.run_scoring_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/one")
    second = b.run_scoring_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/two")
    a = b.read_results(spark, first.results_path)
    c = b.read_results(spark, second.results_path)
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    assert first.accuracy_pct == second.accuracy_pct


def test_scoring_reports_are_written(spark, tables_root, scratch_dir):
    folder = f"{tables_root}/sf0.001"
    sources = {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}
    b.land_sources(spark, sources, f"{scratch_dir}/landing")
    run = b.run_scoring_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("risk_label", StringType()), StructField("n", LongType())])
    got = rows_of_spark(csv.read_snapshot(spark, f"{run.reports_path}/rule_distribution", schema))
    assert_same_rows(got, rows_of_sql(duck(folder), q.RULE_RISK_DISTRIBUTION_SQL))
    sample = spark.read.options(**csv.READ_OPTIONS).csv(f"{run.reports_path}/prediction_sample")
    assert sample.count() == 20


def test_command_line_daily_refresh(spark, tables_root, scratch_dir, capsys):
    import json

    from lendwise.__main__ import main

    folder = f"{tables_root}/sf0.001"
    assert main(["daily-refresh", "--tables", folder, "--root", scratch_dir, "--run-date", "2026-07-01"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    usable = rows_of_sql(duck(folder), f"SELECT count(*) FROM ({b.USABLE_PORTFOLIO_SQL}) u")[0][0]
    assert sum(counts.values()) == usable


def test_command_line_land_score_and_scorecard(spark, tables_root, scratch_dir, capsys):
    import json

    from lendwise.__main__ import main

    folder = f"{tables_root}/sf0.001"
    assert main(["land", "--tables", folder, "--landing", f"{scratch_dir}/landing"]) == 0
    assert main(["score", "--landing", f"{scratch_dir}/landing", "--output", f"{scratch_dir}/scoring"]) == 0
    assert main(["scorecard", "--tables", folder, "--output", f"{scratch_dir}/scorecard"]) == 0
    landed, scored, bands = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()[-3:]]
    con = duck(folder)
    assert scored["row_counts"]["portfolio"] == rows_of_sql(con, q.PORTFOLIO_ROW_COUNT_SQL)[0][0]
    assert landed == {n: scored["row_counts"][n] for n in PORTFOLIO_TABLES}
    from lendwise.plans import scorecard_reports as sc

    assert bands == dict(rows_of_sql(con, sc.SCORECARD_DISTRIBUTION_SQL))


def test_failed_refresh_keeps_the_published_fact_table(spark, tables_root, scratch_dir):
    from lendwise.plans.data_quality import ValidationError

    folder = f"{tables_root}/sf0.001"
    good = {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}
    before = {r["predicted_risk"]: r["n"] for r in b.run_daily_refresh(spark, good, scratch_dir, dt.date(2026, 7, 1)).collect()}
    history = good["loan_history"]
    # A made-up report whose key went missing fails validation on the next day.
    broken = dict(good, loan_history=history.unionByName(history.limit(1).withColumn("applicant_id", F.lit(None).cast("long"))))
    with pytest.raises(ValidationError):
        b.run_daily_refresh(spark, broken, scratch_dir, dt.date(2026, 7, 2))
    after = {r["predicted_risk"]: r["n"] for r in b.predicted_risk_counts(spark).collect()}
    assert after == before


def test_large_snapshots_are_written_as_several_files(spark, tables_root, scratch_dir):
    from lendwise.schemas import SOURCE_SCHEMAS
    from lendwise.sources.csv_snapshots import read_snapshot, write_snapshot
    from lendwise.sources.tables import read_table

    loans = read_table(spark, f"{tables_root}/odd", "loan_details").coalesce(1)
    write_snapshot(loans, f"{scratch_dir}/loans", file_rows=1_000)
    landed = read_snapshot(spark, f"{scratch_dir}/loans", SOURCE_SCHEMAS["loan_details"])
    assert len(landed.inputFiles()) == -(-loans.count() // 1_000) > 1
    assert landed.count() == loans.count() and landed.exceptAll(loans).count() == 0


def test_scoring_job_reports_row_counts_and_accuracy(spark, tables_root, scratch_dir):
    from lendwise.schemas import PORTFOLIO_TABLES
    from lendwise.sources.tables import read_table

    sources = {name: read_table(spark, f"{tables_root}/odd", name) for name in PORTFOLIO_TABLES}
    b.land_sources(spark, sources, f"{scratch_dir}/landing")
    run = b.run_scoring_job(spark, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    counts = {r["table_name"]: int(r["row_count"]) for r in spark.read.csv(f"{run.reports_path}/row_counts", header=True).collect()}
    assert counts == run.row_counts
    accuracy = spark.read.csv(f"{run.reports_path}/accuracy", header=True).first()
    assert float(accuracy["accuracy_pct"]) == run.accuracy_pct
    exported = b.read_results(spark, run.results_path)
    assert b.scored_results(spark, run).exceptAll(exported).count() == 0


def test_published_facts_are_counted_without_scoring_again(spark, tables_root, monkeypatch):
    from lendwise.plans import batch_jobs

    runs, load = [], batch_jobs.warehouse_fact_load
    monkeypatch.setattr(batch_jobs, "warehouse_fact_load", lambda *args: runs.append(1) or load(*args))
    counts = [sorted(map(tuple, batch_jobs.warehouse_risk_counts(spark, f"{tables_root}/odd").collect())) for _ in range(2)]
    assert len(runs) == 1 and counts[0] == counts[1]
    batch_jobs.warehouse_risk_counts(spark, f"{tables_root}/sf0.001")
    assert len(runs) == 2


def test_snapshots_take_little_room_and_read_back(spark, scratch_dir):
    # Made-up rows that repeat as an applicant's loans do.
    rows = spark.range(20_000).select("id", F.concat(F.lit("Applicant "), F.expr("id div 5")).alias("name"), F.lit("Home Loan").alias("purpose"))
    csv.write_snapshot(rows.coalesce(1), f"{scratch_dir}/rows")
    text = rows.select(F.sum(F.length(F.concat_ws(",", "*")) + 1)).first()[0]
    stored = sum(r["length"] for r in spark.read.format("binaryFile").load(f"{scratch_dir}/rows").select("length").collect())
    assert stored < text / 3
    back = csv.read_snapshot(spark, f"{scratch_dir}/rows", rows.schema)
    assert back.count() == 20_000 and back.exceptAll(rows).count() == 0


def test_dimension_keys_are_not_shuffled(spark):
    # Made-up applicants, each with two results.
    results = spark.range(6).select(F.expr("id div 2").alias("applicant_id"), F.lit("x").alias("applicant_name"))
    rows = b.dimension_rows(results, "applicant_key", ["applicant_id", "applicant_name"])
    assert rows.count() == rows.select("applicant_key").distinct().count() == 3
    keyed = results.select(b.dimension_key("applicant_id", "applicant_name").alias("applicant_key"), "*").distinct()
    assert keyed.exceptAll(rows).count() == 0
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "applicant_key" not in plan[plan.index("Exchange"):]


def test_sources_are_landed_at_the_same_time(spark, folder, scratch_dir, monkeypatch):
    import threading

    # Each write waits until the writes of the other two tables have begun.
    all_begun, write = threading.Barrier(len(PORTFOLIO_TABLES), timeout=60), csv.write_snapshot
    monkeypatch.setattr(csv, "write_snapshot", lambda *args: all_begun.wait() >= 0 and write(*args))
    counts = b.land_sources(spark, {n: read_table(spark, folder, n) for n in PORTFOLIO_TABLES}, scratch_dir).collect()
    assert [r["table_name"] for r in counts] == list(PORTFOLIO_TABLES)
    for row in counts:
        assert row["row_count"] == read_table(spark, folder, row["table_name"]).count()


def test_a_failed_step_is_raised_after_the_others_end(spark, scratch_dir):
    from lendwise.session import run_together

    write = lambda: spark.range(5).write.parquet(f"{scratch_dir}/written")
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: 1 / 0, write)
    assert spark.read.parquet(f"{scratch_dir}/written").count() == 5
    assert run_together(spark, lambda: spark.range(3).count(), lambda: 2) == [3, 2]
