"""What the forest queries promise of each other, over all usable rows of the small tables."""

from __future__ import annotations

from collections import Counter

import pytest

from lendwise.plans import model_reports as m
from lendwise.streaming.portfolio_streams import incremental_portfolio_scoring


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def predictions(spark, folder):
    return m.portfolio_predictions(spark, folder).collect()


def _counts(df, *columns):
    return Counter({tuple(r[c] for c in columns): r["n"] for r in df.collect()})


def test_every_usable_row_is_predicted(spark, folder, predictions):
    split = m.train_test_split(spark, folder)
    assert len(predictions) == split.count()
    assert Counter(r["loan_id"] for r in predictions) == Counter(r["loan_id"] for r in split.collect())


def test_fitted_models_are_described(spark, folder):
    assert tuple(m.forest_train(spark, folder).first()) == (20, 17, 3)
    assert [r["position"] for r in m.risk_model_fit(spark, folder).collect()] == [0, 1, 2, 3, 4]


def test_holdout_reports_agree(spark, folder, predictions):
    held = m.holdout_predictions(spark, folder).collect()
    columns = ("loan_id", "applicant_id", "risk_label", "predicted_risk")
    pick = lambda rows: Counter(tuple(r[c] for c in columns) for r in rows)
    assert not pick(held) - pick(predictions)
    matrix = _counts(m.holdout_confusion_matrix(spark, folder), "risk_label", "predicted_risk")
    assert matrix == Counter((r["risk_label"], r["predicted_risk"]) for r in held)
    accuracy = m.model_accuracy(spark, folder).first()
    agree = sum(n for (label, predicted), n in matrix.items() if label == predicted)
    assert accuracy["test_rows"] == len(held)
    assert abs(accuracy["accuracy_pct"] - 100 * agree / len(held)) <= 0.005 + 1e-9


def test_summaries_agree_and_are_sorted(spark, folder, predictions):
    risks = Counter(r["predicted_risk"] for r in predictions)
    for query, column in ((m.risk_by_state, "state"), (m.risk_by_purpose, "loan_purpose")):
        rows = query(spark, folder).collect()
        totals = Counter()
        for r in rows:
            totals[r["predicted_risk"]] += r["n"]
        assert totals == risks
        order = [(r[column] is not None, r[column] or "", r["predicted_risk"]) for r in rows]
        assert order == sorted(order)
    assert m.high_risk_applicants(spark, folder).count() == risks["HIGH"]


def test_reports_cover_every_prediction(spark, folder, predictions):
    pairs = Counter((r["risk_label"], r["predicted_risk"]) for r in predictions)
    report = m.prediction_report(spark, folder).groupBy("risk_label", "predicted_risk").count().collect()
    assert Counter({(r[0], r[1]): r[2] for r in report}) == pairs
    states = m.rule_vs_prediction_by_state(spark, folder).collect()
    assert sum(r["rows"] for r in states) == len(predictions)
    assert sum(r["agree"] for r in states) == sum(n for (label, predicted), n in pairs.items() if label == predicted)


def test_exposure_by_state_adds_up(spark, folder):
    by_risk = {r["predicted_risk"]: (r["loans"], r["amount"]) for r in m.predicted_risk_exposure(spark, folder).collect()}
    rows = m.exposure_by_predicted_band_and_state(spark, folder).collect()
    for risk, totals in by_risk.items():
        own = [r for r in rows if r["predicted_risk"] == risk]
        assert (sum(r["loans"] for r in own), sum(r["amount"] for r in own)) == totals
    assert all(r["state"] is None or r["state"] == r["state"].strip().upper() for r in rows)


def test_incremental_scoring_covers_usable_rows(spark, folder, predictions):
    scored = incremental_portfolio_scoring(spark, folder)
    assert scored.count() == len(predictions)


def test_split_counts_read_no_text_column(spark, folder):
    plan = m.split_row_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "loan_amount" in plan
    assert not [c for c in ("applicant_name", "loan_purpose", "gender", "education") if c in plan]
