"""Repayments, trailing amounts, time to a HIGH report and the applicant dimension against their SQL and plain loops."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from lendwise.plans import applicant_dimension as dimension, loan_book, survival
from lendwise.schemas import LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY
from lendwise.sources.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

QUERIES = [
    (loan_book.repayment_forecast, loan_book.REPAYMENT_FORECAST_SQL),
    (survival.time_to_high_risk, survival.TIME_TO_HIGH_RISK_SQL),
    (dimension.applicant_dimension_history, dimension.APPLICANT_DIMENSION_SQL),
]


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
@pytest.mark.parametrize("query, sql", QUERIES)
def test_queries_equal_their_sql(spark, tables_root, query, sql, size):
    folder = f"{tables_root}/{size}"
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_sql(duck(folder), sql))


def _loan(number, amount, term, day, owner=1):
    return (number, owner, amount, term, 1.0, "x", 0, day)


def test_the_last_instalment_is_what_remains(spark):
    day = dt.datetime(2026, 1, 31, 12)
    rows = [_loan(1, 100_000, 12, day), _loan(2, 0, 5, day), _loan(3, 7, None, day), _loan(4, 10, 1, dt.datetime(2027, 3, 1))]
    found = loan_book.repayments(spark.createDataFrame(rows, LOAN_DETAILS)).orderBy("month").collect()
    assert [float(r["due"]) for r in found] == [0, *[8333.33] * 11, 8333.37, 0, 0, 10]
    assert [r["lent"] for r in found] == [100_000, *[0] * 13, 10, 0]
    assert found[-1]["balance"] == 0 and found[0]["month"] == dt.date(2026, 1, 1)
    assert loan_book.repayments(spark.createDataFrame([], LOAN_DETAILS)).count() == 0


def _check_amounts(row, loans):
    amounts = sorted(r["loan_amount"] for r in loans if r["loan_amount"] is not None)
    exact = len({r["applicant_id"] for r in loans} - {None})
    assert row["loans"] == len(loans)
    assert abs(row["applicants"] - exact) <= (5 if exact < 100 else 0.05 * exact)
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
        if not amounts:
            assert value is None
            continue
        assert value in amounts
        assert bisect_right(amounts, value) >= (q - 0.01) * len(amounts)
        assert bisect_left(amounts, value) <= (q + 0.01) * len(amounts)


def test_trailing_amounts_of_every_day(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    loans = read_table(spark, folder, "loan_details").select("applicant_id", "loan_amount", F.to_date("applied_at").alias("day")).collect()
    rows = {r["day"]: r for r in loan_book.trailing_loan_amounts(spark, folder).collect()}
    first, last = min(r["day"] for r in loans), max(r["day"] for r in loans)
    assert len(rows) == (last - first).days + 1
    for day in [first, last, *sorted(rows)[5::60]]:
        _check_amounts(rows[day], [r for r in loans if day - dt.timedelta(days=89) <= r["day"] <= day])


def test_new_loans_are_added_to_the_summaries_of_their_days(spark, scratch_dir):
    day = lambda n: dt.datetime(2026, 1, n, 5)
    parts = [[_loan(1, 10, 1, day(3)), _loan(2, None, 1, day(9), None)], [_loan(3, 30, 1, day(3), 2), _loan(4, 50, 1, day(1), 2)]]
    for part in parts:
        summaries = loan_book.add_loans(spark, scratch_dir, "loans", spark.createDataFrame(part, LOAN_DETAILS))
    assert sorted(r["day"].day for r in summaries.collect()) == [1, 3, 9]
    found = loan_book.period_amounts(summaries, dt.date(2026, 1, 2), dt.date(2026, 1, 5)).first()
    assert (found["loans"], found["applicants"], found["p90"]) == (2, 2, 30)
    by_day = {r["day"].day: tuple(r)[1:] for r in loan_book.trailing_amounts(summaries, 2).collect()}
    assert by_day[5] == (0, 0, None, None) and by_day[9] == (1, 0, None, None) and by_day[4][0] == 2 and len(by_day) == 9
    assert loan_book.trailing_amounts(loan_book.daily_summaries(spark.createDataFrame([], LOAN_DETAILS))).count() == 0


def test_survival_of_a_few_borrowers(spark):
    at = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    loans = [_loan(i, 1, 1, at(start), i) for i, start in enumerate([0, 0, 0, 5, 50, 0])] + [_loan(9, 1, 1, at(3), 0)]
    report = lambda i, score, n: (i, score, 0, 0, 0, 0, 0.1, at(n))
    history = [report(0, 500, 10), report(1, 700, 9), report(2, 500, 10.5), report(3, 500, 25), report(4, 700, 1), report(5, 500, 0), report(8, 1, 30)]
    tables = [spark.createDataFrame(rows * 2, schema) for rows, schema in ((loans, LOAN_DETAILS), (history, LOAN_HISTORY))]
    rows = [tuple(r) for r in survival.survival_curve(survival.followed_borrowers(*tables)).orderBy("day").collect()]
    assert rows == [(10, 4, 2, 0.5), (20, 2, 1, 0.25)]
    assert survival.survival_curve(survival.followed_borrowers(*[t.limit(0) for t in tables])).count() == 0


def test_versions_merged_in_any_order_give_one_dimension(spark, tables_root, scratch_dir):
    rows = read_table(spark, f"{tables_root}/odd", "loan_applicants").cache()
    newest_first = [rows.where("updated_at >= '2026-01-01'"), rows.where("updated_at < '2026-01-01'"), rows]
    added = [dimension.merge_extract(spark, f"{scratch_dir}/a", part) for part in newest_first]
    dimension.merge_extract(spark, f"{scratch_dir}/b", rows)
    a, b = (rows_of_spark(dimension.applicant_history(spark, f"{scratch_dir}/{x}")) for x in "ab")
    assert_same_rows(a, b)
    assert added[-1] == 0 and sum(added) == len(a)


def test_higher_facts_of_the_same_time_win_whenever_they_come(spark, scratch_dir):
    at = dt.datetime(2026, 1, 1)
    person = lambda name, time: (1, name, None, None, None, None, None, None, None, time)
    for names in (["b", None], ["a"], ["c"]):
        dimension.merge_extract(spark, scratch_dir + "/d", spark.createDataFrame([person(n, at) for n in names], LOAN_APPLICANTS))
    (row,) = dimension.applicant_history(spark, scratch_dir + "/d").collect()
    assert row["applicant_name"] == "c" and row["is_current"]
