"""Streaming jobs: final results equal the batch answers, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import portfolio_reports as q
from lendwise.sources.tables import read_table
from lendwise.streaming import application_streams as aps
from lendwise.streaming import portfolio_streams as ps
from lendwise.streaming import receipt_streams as rs
from lendwise.streaming.sources import stream_table
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

ALERTS_SQL = ps.STREAMING_HIGH_RISK_ALERTS_SQL
SCORED_STREAM_SQL = aps.STREAMING_APPLICATION_SCORECARD_SQL
DEDUP_SQL = aps.STREAMING_APPLICATION_DEDUP_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_results_equal_batch(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    con = duck(folder)
    assert_same_rows(rows_of_spark(ps.streaming_rule_band_counts(spark, folder)), rows_of_sql(con, q.RULE_RISK_DISTRIBUTION_SQL))
    assert_same_rows(rows_of_spark(ps.streaming_high_risk_alerts(spark, folder)), rows_of_sql(con, ALERTS_SQL))
    assert_same_rows(rows_of_spark(aps.streaming_application_scorecard(spark, folder)), rows_of_sql(con, SCORED_STREAM_SQL))
    assert_same_rows(rows_of_spark(aps.streaming_application_dedup(spark, folder)), rows_of_sql(con, DEDUP_SQL))


def test_second_run_adds_nothing(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    first = sorted(map(tuple, ps.streaming_high_risk_alerts(spark, folder).collect()))
    second = sorted(map(tuple, ps.streaming_high_risk_alerts(spark, folder).collect()))
    assert first == second
    counts = {r["risk_label"]: r["n"] for r in ps.streaming_rule_band_counts(spark, folder).collect()}
    again = {r["risk_label"]: r["n"] for r in ps.streaming_rule_band_counts(spark, folder).collect()}
    assert counts == again


def _split_loans(spark, folder, target, parts):
    loans = read_table(spark, folder, "loan_details").withColumn("_part", F.pmod(F.col("loan_id"), F.lit(parts)))
    for i in range(parts):
        loans.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{target}/tmp{i}")
    return [f"{target}/tmp{i}" for i in range(parts)]


def _publish(spark, source_dir, target, name):
    import glob
    import shutil

    (part,) = glob.glob(f"{source_dir}/part-*.parquet")
    shutil.copy(part, f"{target}/{name}")


def test_resume_after_stop_counts_each_loan_once(spark, tables_root, scratch_dir):
    folder = f"{tables_root}/sf0.01"
    incoming = f"{scratch_dir}/incoming"
    import os

    os.makedirs(incoming)
    pieces = _split_loans(spark, folder, f"{scratch_dir}/pieces", 3)
    applicants = read_table(spark, folder, "loan_applicants")
    history = read_table(spark, folder, "loan_history")
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"

    _publish(spark, pieces[0], incoming, "loan_details_0.parquet")
    ps.band_count_stream(stream_table(spark, incoming, "loan_details"), applicants, history, out, ck)
    for i in (1, 2):
        _publish(spark, pieces[i], incoming, f"loan_details_{i}.parquet")
    ps.band_count_stream(stream_table(spark, incoming, "loan_details", 1), applicants, history, out, ck)

    got = rows_of_spark(ps.running_counts(spark, out))
    assert_same_rows(got, rows_of_sql(duck(folder), q.RULE_RISK_DISTRIBUTION_SQL))
    assert spark.read.parquet(f"{out}/totals").select("batch_id").distinct().count() == 3


def test_replayed_batch_replaces_its_partition(spark, scratch_dir):
    df = spark.range(4).withColumnRenamed("id", "x")
    ps.write_batch(df, f"{scratch_dir}/t", 7)
    ps.write_batch(df, f"{scratch_dir}/t", 7)
    ps.write_batch(df, f"{scratch_dir}/t", 8)
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 8


def test_daily_counts_close_windows(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    counts = aps.streaming_daily_application_counts(spark, folder)
    total = counts.agg(F.sum("n")).first()[0]
    assert 0 < total <= read_table(spark, folder, "loan_applications").count()
    assert counts.groupBy("day", "risk_label").count().where("count > 1").count() == 0


def test_incremental_scoring_scores_each_loan_once(spark, tables_root, scratch_dir):
    import os

    from lendwise.operators import portfolio as pf
    from lendwise.operators.forest import score
    from lendwise.plans import model_reports as m

    folder = f"{tables_root}/sf0.001"
    _, fitted = m.train_forest(spark, folder)
    applicants = read_table(spark, folder, "loan_applicants")
    history = read_table(spark, folder, "loan_history")
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    pieces = _split_loans(spark, folder, f"{scratch_dir}/pieces", 2)
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"

    _publish(spark, pieces[0], incoming, "loan_details_0.parquet")
    ps.incremental_scoring_stream(stream_table(spark, incoming, "loan_details"), applicants, history, fitted, out, ck)
    _publish(spark, pieces[1], incoming, "loan_details_1.parquet")
    ps.incremental_scoring_stream(stream_table(spark, incoming, "loan_details"), applicants, history, fitted, out, ck)

    got = spark.read.parquet(f"{out}/results").select("loan_id", "applicant_id", "risk_label", "predicted_risk")
    loans = read_table(spark, folder, "loan_details")
    usable = pf.usable_rows(pf.build_portfolio(applicants, loans, history).withColumn("risk_label", F.lit("x")))
    want = score(fitted, usable.drop("risk_label")).select("loan_id", "applicant_id", "predicted_risk")
    assert got.count() == want.count()
    assert got.drop("risk_label").exceptAll(want).count() == 0
    assert spark.read.parquet(f"{out}/results").select("batch_id").distinct().count() == 2


def test_closed_days_equal_batch_counts(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    got = rows_of_spark(aps.streaming_daily_application_counts(spark, folder))
    days = sorted({r[0] for r in got})
    con = duck(folder)
    sql = (
        "SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, risk_label, CAST(count(*) AS BIGINT) AS n "
        f"FROM ({aps.SCORED_FORMS_SQL}) s GROUP BY 1, 2"
    )
    want = [r for r in rows_of_sql(con, sql) if r[0] in set(days)]
    assert_same_rows(got, want)
    latest = con.sql("SELECT max(CAST(timezone('UTC', submitted_at) AS DATE)) FROM loan_applications").fetchall()[0][0]
    assert days[-1] < latest


def test_folder_tables_stream_like_single_files(spark, small_dir, scratch_dir):
    from lendwise.streaming.sources import run_until_caught_up, stream_table

    loans = spark.read.parquet(f"{small_dir}/loan_details.parquet")
    loans.repartition(3).write.parquet(f"{scratch_dir}/in/loan_details.parquet")
    loans.limit(5).write.parquet(f"{scratch_dir}/in/loan_details_old.parquet")
    for name, folder in (("file", small_dir), ("folder", f"{scratch_dir}/in")):
        stream = stream_table(spark, folder, "loan_details")
        writer = stream.writeStream.format("parquet").option("path", f"{scratch_dir}/{name}")
        run_until_caught_up(writer, f"{scratch_dir}/{name}-checkpoint")
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == loans.count()


def test_alerts_without_any_high_risk_loan_are_empty(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from lendwise.streaming import portfolio_streams

    for name in ("loan_applicants", "loan_details"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    history = spark.read.parquet(f"{small_dir}/loan_history.parquet")
    harmless = {"credit_score": F.lit(800), "previous_defaults": F.lit(0), "debt_to_income_ratio": F.lit(0.1)}
    history.withColumns(harmless).write.parquet(f"{scratch_dir}/loan_history.parquet")
    assert portfolio_streams.streaming_high_risk_alerts(spark, scratch_dir).count() == 0


MATCHES_SQL = """
WITH f AS (SELECT DISTINCT applicant_id AS form, submitted_at FROM loan_applications)
SELECT form, submitted_at, receipt_id, r.applicant_id, received_at
FROM f LEFT JOIN form_receipts r ON application_id = form AND received_at BETWEEN submitted_at AND submitted_at + INTERVAL 30 DAY
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forms_meet_their_receipts(spark, tables_root, scale):
    import datetime as dt

    folder = f"{tables_root}/{scale}"
    con = duck(folder)
    found = rows_of_spark(rs.streaming_receipt_matching(spark, folder))
    assert len(set(found)) == len(found)
    expected = set(rows_of_sql(con, MATCHES_SQL))
    latest = min(r[0] for r in rows_of_sql(con, "SELECT max(submitted_at) FROM loan_applications UNION ALL SELECT max(received_at) FROM form_receipts"))
    # Forms of the last 91 days may still get a receipt.
    open_ = {r for r in expected if r[2] is None and r[1] > latest - dt.timedelta(days=91)}
    assert expected - open_ <= set(found) <= expected
    assert_same_rows(rows_of_spark(rs.streaming_receipt_matching(spark, folder)), found)


def test_receipts_that_arrive_after_a_stop(spark, tables_root, scratch_dir):
    import os

    folder = f"{tables_root}/sf0.001"
    os.makedirs(f"{scratch_dir}/in")
    for name, key in (("loan_applications", "submitted_at"), ("form_receipts", "received_at")):
        rows = read_table(spark, folder, name)
        for i, part in enumerate((rows.where(f"{key} < '2025-10-01'"), rows.where(f"{key} >= '2025-10-01'"))):
            part.coalesce(1).write.parquet(f"{scratch_dir}/{name}{i}")
    for i in range(2):
        for name in ("loan_applications", "form_receipts"):
            _publish(spark, f"{scratch_dir}/{name}{i}", f"{scratch_dir}/in", f"{name}_{i}.parquet")
        streams = [stream_table(spark, f"{scratch_dir}/in", name) for name in ("loan_applications", "form_receipts")]
        rs.receipt_match_stream(*streams, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    in_parts = rows_of_spark(spark.read.schema(rs.MATCHES).parquet(f"{scratch_dir}/out"))
    assert_same_rows(in_parts, rows_of_spark(rs.streaming_receipt_matching(spark, folder)))
