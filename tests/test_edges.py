"""Edge cases of sources, indexing, decoding and replacement, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.functions.rules import fixed_order_risk
from lendwise.operators.features import label_code_table
from lendwise.operators.forest import category_indexer
from lendwise.sources import csv_snapshots as csv
from lendwise.sources import warehouse as wh


def test_inferred_csv_loses_leading_zeros_declared_keeps_them(spark, scratch_dir):
    df = spark.createDataFrame([("007", 1)], "id string, n int")
    csv.write_snapshot(df, f"{scratch_dir}/ids")
    assert csv.read_inferred(spark, f"{scratch_dir}/ids").first()["id"] == 7
    assert csv.read_snapshot(spark, f"{scratch_dir}/ids", df.schema).first()["id"] == "007"


def test_indexer_orders_by_frequency_then_value_and_shares_an_unknown_code(spark):
    cols = ["gender", "employment_type", "education", "loan_purpose"]
    train = spark.createDataFrame([(v, "x", "x", "x") for v in ["b", "a", "c", "c"]], ", ".join(f"{c} string" for c in cols))
    model = category_indexer().fit(train)
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",), (None,)], "gender string").withColumns(
        {c: F.lit("x") for c in cols[1:]}
    )
    codes = [r[0] for r in model.transform(test).select("gender_index").collect()]
    assert codes == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_decoding_follows_the_fitted_order(spark):
    labels = spark.createDataFrame([("HIGH",)] * 5 + [("MEDIUM",)] * 3 + [("LOW",)], "risk_label string")
    table = {r["code"]: r["risk_label"] for r in label_code_table(labels).collect()}
    assert table[0] == "HIGH"
    fixed = spark.createDataFrame([(0,)], "code int").select(fixed_order_risk("code")).first()[0]
    assert fixed == "LOW"


def test_second_write_replaces_the_first(spark, scratch_dir):
    first = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    second = spark.createDataFrame([(9,)], "x int")
    csv.write_snapshot(first, f"{scratch_dir}/snap")
    csv.write_snapshot(second, f"{scratch_dir}/snap")
    assert [r[0] for r in csv.read_snapshot(spark, f"{scratch_dir}/snap", second.schema).collect()] == [9]
    wh.publish_table(spark, first, "edge_db", "t", scratch_dir)
    wh.publish_table(spark, second, "edge_db", "t", scratch_dir)
    assert [r[0] for r in spark.table("edge_db.t").collect()] == [9]
