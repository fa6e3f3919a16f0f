"""Model inputs against plain SQL, and invariants of the fitted forest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.functions.rules import RISK_ORDER
from lendwise.operators.forest import load_risk_model, save_risk_model, score, scored_as
from lendwise.plans import model_reports as m
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (m.category_codes, m.CATEGORY_CODES_SQL),
    (m.label_codes, m.LABEL_CODES_SQL),
    (m.decode_prediction, m.DECODE_PREDICTION_SQL),
    (m.feature_vectors, m.FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, query, sql, scale):
    folder = f"{tables_root}/{scale}"
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_sql(duck(folder), sql))


@pytest.fixture(scope="module")
def trained(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    usable, fitted = m.train_forest(spark, folder)
    return folder, usable, fitted


def test_split_is_complete_disjoint_and_near_80_20(spark, trained):
    folder, usable, _ = trained
    counts = {r["split"]: r["n"] for r in m.split_row_counts(spark, folder).collect()}
    total = usable.count()
    assert counts["train"] + counts["test"] == total
    assert abs(counts["train"] / total - 0.8) <= 0.01
    again = {r["split"]: r["n"] for r in m.split_row_counts(spark, folder).collect()}
    assert again == counts


def test_split_ignores_partitioning(spark, trained):
    folder, usable, _ = trained
    one = usable.repartition(1).groupBy("split").count().collect()
    many = usable.repartition(13).groupBy("split").count().collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_forest_shape_and_probabilities(spark, trained):
    _, usable, fitted = trained
    assert (fitted.num_trees, fitted.num_features, fitted.num_classes) == (20, 17, 3)
    scored = score(fitted, usable)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.abs(F.col("prob_high") + F.col("prob_medium") + F.col("prob_low") - 1)).alias("err"),
        F.count("predicted_risk").alias("named"),
    ).first()
    assert stats["rows"] == usable.count() == stats["named"]
    assert stats["err"] < 1e-9


def test_accuracy_beats_majority_and_names_match_codes(spark, trained):
    _, usable, fitted = trained
    test = score(fitted, usable.where(F.col("split") == "test"))
    acc = m.accuracy_of(test).first()["accuracy_pct"]
    majority = test.groupBy("risk_label").count().agg(F.max("count")).first()[0] / test.count() * 100
    assert acc >= majority
    by_code = test.withColumn("code", F.array_position(F.array(*[F.lit(x) for x in fitted.labels]), F.col("risk_label")) - 1)
    code_acc = by_code.agg(F.avg((F.col("code") == F.col("prediction")).cast("double"))).first()[0] * 100
    assert abs(code_acc - acc) < 0.01


def test_saved_model_predicts_the_same(spark, trained, scratch_dir):
    _, usable, fitted = trained
    path = save_risk_model(fitted, f"{scratch_dir}/model")
    reloaded = load_risk_model(path)
    sample = usable.drop("risk_label")
    a = score(fitted, sample).select("loan_id", "prediction").exceptAll(score(reloaded, sample).select("loan_id", "prediction"))
    assert a.count() == 0


def test_feature_importance_sums_to_one(spark, tables_root):
    rows = m.forest_feature_importance(spark, f"{tables_root}/sf0.01").collect()
    assert len(rows) == 17
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    top = sum(r["importance"] for r in rows if r["feature"] in ("credit_score", "previous_defaults", "debt_to_income_ratio"))
    assert top > 0.5


def test_exposure_totals_do_not_depend_on_the_model(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    rows = m.predicted_risk_exposure(spark, folder).collect()
    usable = m.usable_portfolio(spark, folder).select("loan_id", "loan_amount").distinct()
    assert sum(r["loans"] for r in rows) == usable.count()
    assert sum(r["amount"] for r in rows) == usable.agg(F.sum("loan_amount")).first()[0]


def test_unseen_and_null_categories_score_without_failing(spark, trained):
    _, usable, fitted = trained
    base = usable.drop("risk_label", "split").limit(3)
    # Made-up category spellings never seen in training, and nulls.
    odd = base.withColumns({
        "gender": F.lit("Unlisted"),
        "employment_type": F.lit(None).cast("string"),
        "education": F.lit("Self-taught"),
        "loan_purpose": F.lit(None).cast("string"),
    })
    rows = score(fitted, odd).select("predicted_risk").collect()
    assert len(rows) == 3 and all(r[0] in ("HIGH", "MEDIUM", "LOW") for r in rows)


def test_forest_does_not_depend_on_the_order_of_rows(spark, tables_root):
    from pyspark.sql import functions as F

    from lendwise.operators.forest import fit_risk_model, score
    from lendwise.plans.model_reports import usable_portfolio

    rows = usable_portfolio(spark, f"{tables_root}/odd").where("loan_id % 5 = 0").persist()
    one, other = (fit_risk_model(rows.repartition(n, F.rand(n))) for n in (3, 5))
    digest = lambda m: score(m, rows).agg(F.sum(F.xxhash64("loan_id", "prob_high", "prob_low").cast("decimal(38,0)"))).first()[0]
    assert digest(one) == digest(other)
    rows.unpersist()


def test_rows_are_laid_out_once_for_all_depths(spark, tables_root):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from lendwise.operators.forest import DEFAULT_FOREST, fit_by_depth, fit_risk_model
    from lendwise.plans.model_reports import stored_usable_portfolio

    rows = stored_usable_portfolio(spark, f"{tables_root}/odd").where("loan_id % 5 = 0")
    read = spark.sparkContext.accumulator(0)
    # Only the layout needs loan_id, so this counts the rows laid out.
    counted = F.udf(lambda value: read.add(1) or value, "long").asNondeterministic()
    settings = replace(DEFAULT_FOREST, stored_input=True)
    by_depth = fit_by_depth(rows.withColumn("loan_id", counted("loan_id")), settings, (2, 4))
    assert read.value == rows.count()
    alone = fit_risk_model(rows, replace(settings, max_depth=4))
    trees = lambda fitted: fitted.forest.toDebugString.split("\n", 1)[1]
    assert trees(by_depth[4]) == trees(alone) != trees(by_depth[2])


def test_rows_of_a_risk_are_those_named_so(spark, trained):
    _, usable, fitted = trained
    scored = score(fitted, usable)
    named = {r["predicted_risk"]: r["count"] for r in scored.groupBy("predicted_risk").count().collect()}
    for risk in RISK_ORDER:
        found = scored_as(fitted, scored, risk).select("predicted_risk").collect()
        assert [r[0] for r in found] == [risk] * named.get(risk, 0)
    assert scored_as(fitted, scored, "UNKNOWN").isEmpty()


def test_high_risk_rows_are_found_by_one_run_of_the_forest(spark, trained):
    plan = m.high_risk_applicants(spark, trained[0])._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "UDF(" in line]
    assert len(filters) == 1 and filters[0].count("features") == 1
