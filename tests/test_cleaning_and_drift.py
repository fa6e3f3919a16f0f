"""The cleaned portfolio and the drift of the model's features against their SQL, and on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from lendwise.operators.distribution import quantile_limits
from lendwise.plans import cleaning, drift
from lendwise.schemas import LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY
from lendwise.sources import warehouse as wh
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_clean_portfolio_equals_its_sql(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    con = duck(folder)
    clean = cleaning.portfolio_cleaning_job(spark, folder)
    assert_same_rows(rows_of_spark(clean), rows_of_sql(con, cleaning.PORTFOLIO_CLEANING_SQL))
    aside = wh.read_table(spark, "loan_dw", "loan_quarantine")
    every = Counter(r[0] for r in clean.select("loan_id").collect()) + Counter(r["loan_id"] for r in aside.collect())
    assert every == Counter(r[0] for r in con.sql("SELECT loan_id FROM loan_details").fetchall())
    kept = {r["loan_id"]: tuple(r)[:-1] for r in aside.collect()}
    stored = {r["loan_id"]: tuple(r) for r in spark.read.schema(LOAN_DETAILS).parquet(f"{folder}/loan_details.parquet").collect()}
    assert all(repr(stored[i]) == repr(row) for i, row in kept.items())


def test_reasons_of_quarantined_loans(spark, scratch_dir):
    day = lambda n: dt.datetime(2026, 1, n)
    person = lambda i, name, n: (i, name, 30, " male", 1, "x", 1, "y", "z", day(n))
    report = lambda i, score, n, ratio=float("nan"): (i, score, 0, 0, 0, 0, ratio, day(n))
    applicants = [person(1, "new", 2), person(1, "new", 2), person(1, "old", 1), person(2, "a", 1), person(2, "b", 1)]
    applicants += [person(3, "c", 1), person(4, "d", 1), person(5, None, 1), person(5, None, 1)]
    history = [report(1, 700, 2), report(1, 700, 2), report(1, 500, 1), report(2, 1, 1), report(4, 1, 1), report(4, 2, 1), report(5, None, 1), report(6, 1, 1)]
    loans = [(10 + i, owner, 5, 12, 1.0, " home loan\t", 0, day(3)) for i, owner in enumerate([1, 2, 3, 4, 5, 6, None])]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((applicants, LOAN_APPLICANTS), (loans, LOAN_DETAILS), (history, LOAN_HISTORY))]
    counts = {r["reason"]: r["loans"] for r in cleaning.clean_portfolio(spark, *tables, scratch_dir).collect()}
    assert counts == {None: 2, "no_applicant": 2, "conflicting_applicant": 1, "no_report": 1, "conflicting_report": 1}
    clean = {r["loan_id"]: r for r in wh.read_table(spark, "loan_dw", "clean_portfolio").collect()}
    assert set(clean) == {10, 14} and clean[10]["applicant_name"] == "new" and clean[10]["credit_score"] == 700
    assert (clean[10]["gender"], clean[10]["loan_purpose"]) == ("MALE", "HOME LOAN")
    aside = {r["loan_id"]: r for r in wh.read_table(spark, "loan_dw", "loan_quarantine").collect()}
    assert {i: r["reason"] for i, r in aside.items()} == {
        11: "conflicting_applicant", 12: "no_report", 13: "conflicting_report", 15: "no_applicant", 16: "no_applicant"
    }
    assert aside[11]["loan_purpose"] == " home loan\t"
    empty = [table.limit(0) for table in tables]
    assert cleaning.clean_portfolio(spark, *empty, scratch_dir).count() == 0
    assert wh.read_table(spark, "loan_dw", "clean_portfolio").count() == wh.read_table(spark, "loan_dw", "loan_quarantine").count() == 0


def test_published_tables_keep_their_columns(spark, scratch_dir):
    wh.publish_table(spark, spark.range(3), "columns_db", "t", scratch_dir)
    with pytest.raises(ValueError, match="drop it"):
        wh.publish_table(spark, spark.range(3).selectExpr("id", "id AS more"), "columns_db", "t", scratch_dir)
    assert spark.table("columns_db.t").count() == 3


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_drift_equals_its_sql(spark, tables_root, size):
    folder = f"{tables_root}/{size}"
    found = rows_of_spark(drift.feature_drift_report(spark, folder))
    assert_same_rows(found, rows_of_sql(duck(folder), drift.FEATURE_DRIFT_SQL))
    assert len(found) == 17


def test_drift_without_a_second_month(spark, scratch_dir):
    tables = [spark.createDataFrame([], schema) for schema in (LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY)]
    rows = drift.stability_index(drift.feature_values(*tables, f"{scratch_dir}/a"), f"{scratch_dir}/b").collect()
    assert len(rows) == 17 and {tuple(r)[1:] for r in rows} == {(0, 0, None)}


def test_quantile_limits_by_definition(spark, scratch_dir):
    pick = random.Random(4)
    counts = {(f, float(pick.randrange(-500, 500))): pick.choice([1, 1, 3, 400]) for f in "abc" for _ in range(200)} | {("one", 2.5): 7}
    found = quantile_limits(spark.createDataFrame([(f, v, n) for (f, v), n in counts.items()], "feature string, value double, n long"), 10, f"{scratch_dir}/q")
    for row in found.collect():
        values = sorted(v for (f, v), n in counts.items() if f == row["feature"] for _ in range(n))
        assert row["limits"] == [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)]
    assert found.count() == 4
