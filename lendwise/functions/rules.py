"""The fixed credit rule that labels a portfolio row HIGH, MEDIUM or LOW."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, functions as F

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"

#: Risk names from worst to best.
RISK_ORDER = (HIGH, MEDIUM, LOW)


@dataclass(frozen=True)
class RulePolicy:
    """Thresholds of the credit rule; the first matching tier wins.

    HIGH when the score is below ``high_score_below``, defaults exceed
    ``high_defaults_above`` or the debt ratio exceeds ``high_ratio_above``;
    MEDIUM when the score is below ``medium_score_below``, defaults equal
    ``medium_defaults_equal`` or the ratio exceeds ``medium_ratio_above``;
    LOW otherwise.
    """

    high_score_below: int = 600
    high_defaults_above: int = 1
    high_ratio_above: float = 0.8
    medium_score_below: int = 700
    medium_defaults_equal: int = 1
    medium_ratio_above: float = 0.5


DEFAULT_RULE = RulePolicy()


def rule_is_high(score: Column, defaults: Column, ratio: Column, policy: RulePolicy = DEFAULT_RULE) -> Column:
    """True when the HIGH tier matches.

    Comparisons with null are not true, so a null input never triggers a tier
    on its own; Spark orders NaN above every number, so a NaN ratio is HIGH.
    The result is never null.
    """
    return F.coalesce(
        (score < policy.high_score_below)
        | (defaults > policy.high_defaults_above)
        | (ratio > policy.high_ratio_above),
        F.lit(False),
    )


def rule_is_medium_or_worse(
    score: Column, defaults: Column, ratio: Column, policy: RulePolicy = DEFAULT_RULE
) -> Column:
    return F.coalesce(
        (score < policy.medium_score_below)
        | (defaults == policy.medium_defaults_equal)
        | (ratio > policy.medium_ratio_above),
        F.lit(False),
    )


def rule_risk_label(
    score: Column | str = "credit_score",
    defaults: Column | str = "previous_defaults",
    ratio: Column | str = "debt_to_income_ratio",
    policy: RulePolicy = DEFAULT_RULE,
) -> Column:
    """HIGH / MEDIUM / LOW by the credit rule (never null)."""
    score, defaults, ratio = (F.col(c) if isinstance(c, str) else c for c in (score, defaults, ratio))
    return (
        F.when(rule_is_high(score, defaults, ratio, policy), F.lit(HIGH))
        .when(rule_is_medium_or_worse(score, defaults, ratio, policy), F.lit(MEDIUM))
        .otherwise(F.lit(LOW))
    )


def label_severity(label: Column | str) -> Column:
    """3 for HIGH, 2 for MEDIUM, 1 for LOW, so ``max`` picks the worst label."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label == HIGH, 3).when(label == MEDIUM, 2).when(label == LOW, 1)


def severity_label(severity: Column | str) -> Column:
    severity = F.col(severity) if isinstance(severity, str) else severity
    return F.when(severity == 3, HIGH).when(severity == 2, MEDIUM).when(severity == 1, LOW)


def fixed_order_risk(code: Column | str) -> Column:
    """Decode a class number by the fixed order LOW, MEDIUM, then HIGH for any other code."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code == 0, LOW).when(code == 1, MEDIUM).otherwise(HIGH)
