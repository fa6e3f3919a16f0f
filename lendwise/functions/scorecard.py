"""The additive points scorecard over application forms.

Six factors each score a few points, the first matching tier winning; the
total (0 to 15) is banded HIGH / MEDIUM / LOW and HIGH sets the derived
default flag.  A factor whose input is null is null rather than zero, so an
incomplete form gets no total, band or flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, functions as F

from lendwise.functions.ratios import dti_ratio, ltv_ratio, monthly_emi

# A tier is (comparison, threshold, points); comparisons are "<" or ">".
Tier = tuple[str, float, int]


def tier_points(value: Column, tiers: tuple[Tier, ...], otherwise: int = 0) -> Column:
    """Points of the first tier whose comparison holds; null for a null input."""
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for op, threshold, points in tiers:
        test = value < threshold if op == "<" else value > threshold
        expr = expr.when(test, F.lit(points))
    return expr.otherwise(F.lit(otherwise))


@dataclass(frozen=True)
class ScorecardPolicy:
    """Scorecard tiers and band cut-offs (first matching tier wins)."""

    credit_score: tuple[Tier, ...] = (("<", 550, 3), ("<", 650, 2), ("<", 750, 1))
    dti_ratio: tuple[Tier, ...] = ((">", 0.5, 3), (">", 0.35, 2), (">", 0.20, 1))
    missed_payments: tuple[Tier, ...] = ((">", 6, 3), (">", 2, 2), (">", 0, 1))
    existing_loans: tuple[Tier, ...] = ((">", 3, 2),)
    employment_years: tuple[Tier, ...] = (("<", 1, 2),)
    ltv_ratio: tuple[Tier, ...] = ((">", 1.5, 2),)
    high_at: int = 8
    medium_at: int = 4
    point_names: dict = field(
        default_factory=lambda: {
            "credit_score": "credit_points",
            "dti_ratio": "dti_points",
            "missed_payments": "missed_payment_points",
            "existing_loans": "existing_loan_points",
            "employment_years": "employment_points",
            "ltv_ratio": "ltv_points",
        }
    )


DEFAULT_SCORECARD = ScorecardPolicy()


def ratio_columns() -> dict[str, Column]:
    """monthly_emi, dti_ratio and ltv_ratio of an application form."""
    return {
        "monthly_emi": monthly_emi("loan_amount", "loan_tenure_months"),
        "dti_ratio": dti_ratio("loan_amount", "loan_tenure_months", "annual_income"),
        "ltv_ratio": ltv_ratio("loan_amount", "annual_income"),
    }


def point_columns(policy: ScorecardPolicy = DEFAULT_SCORECARD) -> dict[str, Column]:
    """The six factor points; expects dti_ratio and ltv_ratio to be present."""
    return {
        policy.point_names[name]: tier_points(F.col(name), getattr(policy, name))
        for name in ("credit_score", "dti_ratio", "missed_payments", "existing_loans", "employment_years", "ltv_ratio")
    }


def band(score: Column, policy: ScorecardPolicy = DEFAULT_SCORECARD) -> Column:
    return (
        F.when(score >= policy.high_at, F.lit("HIGH"))
        .when(score >= policy.medium_at, F.lit("MEDIUM"))
        .when(score.isNotNull(), F.lit("LOW"))
    )


def with_scorecard(forms, policy: ScorecardPolicy = DEFAULT_SCORECARD):
    """Add monthly_emi, dti_ratio, ltv_ratio, risk_score, risk_label, default_flag."""
    out = forms.withColumns(ratio_columns())
    points = point_columns(policy)
    total = None
    for expr in points.values():
        total = expr if total is None else total + expr
    out = out.withColumn("risk_score", total.cast("int"))
    out = out.withColumn("risk_label", band(F.col("risk_score"), policy))
    return out.withColumn(
        "default_flag",
        F.when(F.col("risk_label").isNotNull(), (F.col("risk_label") == "HIGH").cast("int")),
    )


def with_points(forms, policy: ScorecardPolicy = DEFAULT_SCORECARD):
    """Add the ratios and the six factor point columns."""
    return forms.withColumns(ratio_columns()).withColumns(point_columns(policy))
