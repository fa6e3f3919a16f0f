"""Jobs that compare, choose, calibrate and explain forests, over all usable rows of the small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from lendwise.plans import model_reports as reports
from lendwise.schemas import PORTFOLIO_TABLES
from lendwise.sources.register import current_path, enter_path


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def usable(spark, folder):
    return reports.stored_usable_portfolio(spark, folder).cache()


def test_newest_entry_of_a_name_counts(spark, scratch_dir):
    register = f"{scratch_dir}/register"
    assert current_path(spark, register, "a") is None
    for name, path in (("a", "1"), ("b", "2"), ("a", "0")):
        enter_path(spark, register, name, path)
    assert [current_path(spark, register, name) for name in "abc"] == ["0", "2", None]


def test_reports_share_one_forest_until_the_tables_change(spark, folder, scratch_dir, monkeypatch):
    for name in PORTFOLIO_TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    fits = []
    fit = reports.fit_risk_model
    monkeypatch.setattr(reports, "fit_risk_model", lambda *args: fits.append(1) or fit(*args))
    reports.model_accuracy(spark, scratch_dir).collect()
    reports.risk_by_state(spark, scratch_dir).collect()
    assert len(fits) == 1
    spark.read.parquet(f"{folder}/loan_history.parquet").limit(400).write.mode("append").parquet(f"{scratch_dir}/loan_history.parquet")
    reports.model_accuracy(spark, scratch_dir).collect()
    assert len(fits) == 2


def isotonic(pairs: list[tuple[float, float]]) -> dict[float, float]:
    """Least-squares non-decreasing fit by pooling neighbours."""
    groups = defaultdict(list)
    for x, y in pairs:
        groups[x].append(y)
    blocks = []
    for x in sorted(groups):
        blocks.append([[x], sum(groups[x]), len(groups[x])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return {x: total / n for xs, total, n in blocks for x in xs}
