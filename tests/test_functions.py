"""Boundary cases of the rule, the ratios and the scorecard on small made-up rows."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from lendwise.functions.ratios import div_half_even, dti_ratio, ltv_ratio, monthly_emi
from lendwise.functions.rules import rule_risk_label
from lendwise.functions.scorecard import with_points, with_scorecard
from lendwise.functions.text import canonical_text

RULE_CASES = [
    (599, 0, 0.1, "HIGH"),
    (600, 0, 0.1, "MEDIUM"),
    (699, 0, 0.1, "MEDIUM"),
    (700, 0, 0.5, "LOW"),
    (700, 0, 0.5001, "MEDIUM"),
    (700, 0, 0.8, "MEDIUM"),
    (700, 0, 0.8001, "HIGH"),
    (800, 1, 0.1, "MEDIUM"),
    (800, 2, 0.1, "HIGH"),
    (None, 2, 0.1, "HIGH"),
    (None, None, None, "LOW"),
    (800, 0, float("nan"), "HIGH"),
]


def test_rule_boundaries(spark):
    df = spark.createDataFrame(
        [(s, d, r) for s, d, r, _ in RULE_CASES],
        "credit_score int, previous_defaults int, debt_to_income_ratio double",
    )
    got = [r[0] for r in df.select(rule_risk_label()).collect()]
    assert got == [c[3] for c in RULE_CASES]


SEVERITY = {"LOW": 0, "MEDIUM": 1, "HIGH": 2}


@settings(max_examples=60, deadline=None)
@given(
    score=st.integers(250, 950),
    defaults=st.integers(0, 5),
    ratio=st.floats(0, 2, allow_nan=False),
    worse=st.sampled_from(["score", "defaults", "ratio"]),
)
def test_worsening_never_lowers_the_label(spark, score, defaults, ratio, worse):
    bumped = {
        "score": (score - 37, defaults, ratio),
        "defaults": (score, defaults + 1, ratio),
        "ratio": (score, defaults, ratio + 0.13),
    }[worse]
    df = spark.createDataFrame([(score, defaults, ratio), bumped], "credit_score int, previous_defaults int, debt_to_income_ratio double")
    before, after = [r[0] for r in df.select(rule_risk_label()).collect()]
    assert SEVERITY[after] >= SEVERITY[before]


RATIO_CASES = [
    (1200000, 60, 600000, 20000.0, 0.4, 0.6667),
    (50000, 120, 5000000, 416.67, 0.001, 0.0033),
    (5000000, 12, 120000, 416666.67, 41.6667, 13.8889),
    (50019, 24, 120000, 2084.12, 0.2084, 0.1389),
    (120000, 0, 120000, None, None, 0.3333),
    (120000, 12, 0, 10000.0, None, None),
    (None, 12, 120000, None, None, None),
]


def test_ratio_examples(spark):
    df = spark.createDataFrame(
        [c[:3] for c in RATIO_CASES], "loan_amount long, loan_tenure_months int, annual_income long"
    )
    got = df.select(monthly_emi(), dti_ratio(), ltv_ratio()).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in RATIO_CASES]


@settings(max_examples=40, deadline=None)
@given(n=st.integers(-(10**15), 10**15), d=st.integers(1, 10**9))
def test_half_even_matches_exact_integer_rounding(spark, n, d):
    q, r = divmod(abs(n), d)
    if 2 * r > d or (2 * r == d and q % 2 == 1):
        q += 1
    want = q if n >= 0 else -q
    got = spark.createDataFrame([(n, d)], "n long, d long").select(div_half_even(F.col("n"), F.col("d"))).first()[0]
    assert got == want


SCORECARD_POINTS = {
    "credit_score": [(549, 3), (550, 2), (649, 2), (650, 1), (749, 1), (750, 0)],
    "missed_payments": [(0, 0), (1, 1), (2, 1), (3, 2), (6, 2), (7, 3)],
    "existing_loans": [(3, 0), (4, 2)],
    "employment_years": [(0, 2), (1, 0)],
}


@pytest.mark.parametrize("column,cases", SCORECARD_POINTS.items())
def test_scorecard_tiers(spark, column, cases):
    base = {
        "credit_score": 800, "missed_payments": 0, "existing_loans": 0, "employment_years": 5,
        "loan_amount": 120000, "loan_tenure_months": 12, "annual_income": 5000000,
    }
    rows = [dict(base, **{column: value}) for value, _ in cases]
    df = spark.createDataFrame(rows)
    names = {"credit_score": "credit_points", "missed_payments": "missed_payment_points",
             "existing_loans": "existing_loan_points", "employment_years": "employment_points"}
    got = [r[0] for r in with_points(df).select(names[column]).collect()]
    assert got == [p for _, p in cases]


def test_bands_and_null_points(spark):
    rows = [
        # (credit, missed, existing, years) chosen to total 3, 4, 7, 8 points
        (700, 0, 0, 0, 3, "LOW", 0),
        (600, 0, 0, 0, 4, "MEDIUM", 0),
        (500, 3, 0, 0, 7, "MEDIUM", 0),
        (500, 1, 4, 0, 8, "HIGH", 1),
        (None, 1, 4, 0, None, None, None),
    ]
    df = spark.createDataFrame(
        [(c, m, e, y, 120000, 12, 5000000) for c, m, e, y, *_ in rows],
        "credit_score int, missed_payments int, existing_loans int, employment_years int, "
        "loan_amount long, loan_tenure_months int, annual_income long",
    )
    got = [tuple(r) for r in with_scorecard(df).select("risk_score", "risk_label", "default_flag").collect()]
    assert got == [tuple(r[4:]) for r in rows]


def test_canonical_text(spark):
    df = spark.createDataFrame([(" Salaried",), ("SALARIED  ",), ("\tsalaried\n",), (None,)], "v string")
    assert [r[0] for r in df.select(canonical_text("v")).collect()] == ["SALARIED"] * 3 + [None]


def test_dti_uses_rounded_instalment(spark):
    # 50,019 / 24 = 2084.125 rounds to 2084.12 before the yearly figure is taken.
    df = spark.createDataFrame([(50019, 24, 120000)], "loan_amount long, loan_tenure_months int, annual_income long")
    emi, dti = df.select(monthly_emi(), dti_ratio()).first()
    assert emi == 2084.12 and math.isclose(dti, 0.2084)


def test_utc_dates_ignore_the_session_time_zone(spark):
    import datetime as dt

    from lendwise.functions.dates import utc_date, utc_month

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 2025-03-01 03:00 UTC is still February in Los Angeles.
        df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        day, month = df.select(utc_date("ts"), utc_month("ts")).first()
        assert (day, month) == (dt.date(2025, 3, 1), dt.date(2025, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@settings(max_examples=40, deadline=None)
@given(
    credit=st.integers(250, 950),
    missed=st.integers(0, 14),
    existing=st.integers(0, 6),
    years=st.integers(0, 30),
    amount=st.integers(50_000, 5_000_000),
    income=st.integers(120_000, 5_000_000),
    worse=st.sampled_from(["credit", "missed", "existing", "years", "amount", "income"]),
)
def test_worsening_one_input_never_lowers_the_score(spark, credit, missed, existing, years, amount, income, worse):
    row = dict(credit_score=credit, missed_payments=missed, existing_loans=existing, employment_years=years,
               loan_amount=amount, loan_tenure_months=36, annual_income=income)
    bumped = dict(row)
    if worse == "credit":
        bumped["credit_score"] = credit - 60
    elif worse == "missed":
        bumped["missed_payments"] = missed + 2
    elif worse == "existing":
        bumped["existing_loans"] = existing + 1
    elif worse == "years":
        bumped["employment_years"] = max(0, years - 1)
    elif worse == "amount":
        bumped["loan_amount"] = amount * 2
    else:
        bumped["annual_income"] = max(1, income // 2)
    schema = ("credit_score int, missed_payments int, existing_loans int, employment_years int, "
              "loan_amount long, loan_tenure_months int, annual_income long")
    cols = ["credit_score", "missed_payments", "existing_loans", "employment_years", "loan_amount", "loan_tenure_months", "annual_income"]
    df = spark.createDataFrame([tuple(row[c] for c in cols), tuple(bumped[c] for c in cols)], schema)
    before, after = [r[0] for r in with_scorecard(df).select("risk_score").collect()]
    assert after >= before


def test_percentages_round_half_to_even(spark):
    from lendwise.functions.ratios import percent_half_even
    from lendwise.session import settings_for_input

    rows = [(1, 16, 6.2), (3, 16, 18.8), (1, 8, 12.5), (2, 3, 66.7), (0, 5, 0.0), (1, 0, None)]
    df = spark.createDataFrame([r[:2] for r in rows], "part long, whole long")
    got = [r[0] for r in df.select(percent_half_even(F.col("part"), F.col("whole"), 1)).collect()]
    assert got == [r[2] for r in rows]
    settings = settings_for_input(100 * 1024**4)
    assert int(settings["spark.sql.shuffle.partitions"]) == 409_600
