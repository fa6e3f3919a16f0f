"""Column expressions: the credit rule, affordability ratios and the scorecard."""

from lendwise.functions.rules import RulePolicy, rule_risk_label, label_severity, severity_label
from lendwise.functions.ratios import div_half_even, monthly_emi, dti_ratio, ltv_ratio
from lendwise.functions.scorecard import ScorecardPolicy, with_points, with_scorecard
from lendwise.functions.text import canonical_text

__all__ = [
    "RulePolicy",
    "rule_risk_label",
    "label_severity",
    "severity_label",
    "div_half_even",
    "monthly_emi",
    "dti_ratio",
    "ltv_ratio",
    "ScorecardPolicy",
    "with_points",
    "with_scorecard",
    "canonical_text",
]
