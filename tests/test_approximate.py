"""Approximate aggregates checked against exact answers computed by DuckDB."""

from __future__ import annotations

import bisect

import pytest

from lendwise.plans import approximate as ap
from lendwise.plans.sql_parts import LABELLED_PORTFOLIO_SQL
from tests.compare import duck


def _groups(con, sql):
    groups = {}
    for key, value in con.sql(sql).fetchall():
        groups.setdefault(key, []).append(value)
    return {k: sorted(v for v in vs if v is not None) for k, vs in groups.items()}


def _rank_ok(values, got, q, slack=0.01):
    n = len(values)
    if n == 0:
        return got is None
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    if lo == hi:
        return False
    return lo <= (q + slack) * n and hi >= (q - slack) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    con = duck(folder)
    cases = [
        (ap.approx_income_quantiles_by_band, "risk_label", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
         f"SELECT risk_label, income FROM ({LABELLED_PORTFOLIO_SQL}) l"),
        (ap.approx_credit_score_percentiles_by_state, "state", {"p10": 0.1, "p50": 0.5, "p90": 0.9},
         f"SELECT state, credit_score FROM ({LABELLED_PORTFOLIO_SQL}) l"),
        (ap.approx_loan_amount_quantiles_by_purpose, "loan_purpose", {"p50": 0.5, "p90": 0.9},
         "SELECT loan_purpose, loan_amount FROM loan_details"),
    ]
    for query, key, fractions, sql in cases:
        exact = _groups(con, sql)
        rows = query(spark, folder).collect()
        assert {r[key] for r in rows} == set(exact)
        for r in rows:
            for column, q in fractions.items():
                assert _rank_ok(exact[r[key]], r[column], q), (query.__name__, r[key], column)


def test_loan_counts_are_exact(spark, tables_root):
    folder = f"{tables_root}/odd"
    want = dict(duck(folder).sql("SELECT loan_purpose, count(*) FROM loan_details GROUP BY 1").fetchall())
    got = {r["loan_purpose"]: r["loans"] for r in ap.approx_loan_amount_quantiles_by_purpose(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_applicants_within_tolerance(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    want = dict(duck(folder).sql(
        f"SELECT risk_label, count(DISTINCT applicant_id) FROM ({LABELLED_PORTFOLIO_SQL}) l GROUP BY 1"
    ).fetchall())
    got = {r["risk_label"]: r["applicants"] for r in ap.approx_distinct_applicants_by_band(spark, folder).collect()}
    assert set(got) == set(want)
    for label, exact in want.items():
        assert abs(got[label] - exact) <= (5 if exact < 100 else 0.05 * exact)
