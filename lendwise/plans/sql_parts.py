"""SQL fragments shared by the plain-SQL statements of the queries."""

#: The credit rule as a SQL expression over a portfolio row.
RULE_LABEL_SQL = (
    "CASE WHEN credit_score < 600 OR previous_defaults > 1 OR debt_to_income_ratio > 0.8 THEN 'HIGH' "
    "WHEN credit_score < 700 OR previous_defaults = 1 OR debt_to_income_ratio > 0.5 THEN 'MEDIUM' "
    "ELSE 'LOW' END"
)

#: The portfolio: one row per matching applicant, loan and history row.
PORTFOLIO_SQL = (
    "SELECT * FROM loan_applicants JOIN loan_details USING (applicant_id) "
    "JOIN loan_history USING (applicant_id)"
)

#: The portfolio with its rule label.
LABELLED_PORTFOLIO_SQL = f"SELECT *, {RULE_LABEL_SQL} AS risk_label FROM ({PORTFOLIO_SQL}) p"

#: Severity of a label (3 = HIGH) and back.
SEVERITY_SQL = "CASE risk_label WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END"
SEVERITY_NAME_SQL = "CASE {0} WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END"

NUMERIC_FEATURES_SQL = (
    "age", "income", "employment_years", "loan_amount", "loan_term", "interest_rate",
    "existing_loans", "credit_score", "previous_loans", "previous_defaults",
    "on_time_payments", "late_payments", "debt_to_income_ratio",
)

#: Portfolio rows the model can use: no null or NaN numeric feature.
USABLE_CONDITION_SQL = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("interest_rate", "debt_to_income_ratio") else "")
    for c in NUMERIC_FEATURES_SQL
)
USABLE_PORTFOLIO_SQL = f"SELECT * FROM ({LABELLED_PORTFOLIO_SQL}) l WHERE {USABLE_CONDITION_SQL}"


def half_even_sql(numerator: str, denominator: str) -> str:
    """Integer ``numerator / denominator`` rounded half to even (both non-negative)."""
    q = f"(({numerator}) // ({denominator}))"
    r = f"(({numerator}) % ({denominator}))"
    return (
        f"(CASE WHEN ({denominator}) > 0 THEN {q} + CASE WHEN 2 * {r} > ({denominator}) "
        f"OR (2 * {r} = ({denominator}) AND {q} % 2 = 1) THEN 1 ELSE 0 END END)"
    )
