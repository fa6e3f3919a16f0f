"""Declared schemas of the lending source tables.

Reading with a declared schema avoids an inference pass over the data and
keeps types stable between Parquet sources and CSV snapshots.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING, TS = (
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.StringType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LOAN_APPLICANTS = _schema(
    ("applicant_id", LONG),
    ("applicant_name", STRING),
    ("age", INT),
    ("gender", STRING),
    ("income", LONG),
    ("employment_type", STRING),
    ("employment_years", INT),
    ("education", STRING),
    ("state", STRING),
    ("updated_at", TS),
)

LOAN_DETAILS = _schema(
    ("loan_id", LONG),
    ("applicant_id", LONG),
    ("loan_amount", LONG),
    ("loan_term", INT),
    ("interest_rate", DOUBLE),
    ("loan_purpose", STRING),
    ("existing_loans", INT),
    ("applied_at", TS),
)

LOAN_HISTORY = _schema(
    ("applicant_id", LONG),
    ("credit_score", INT),
    ("previous_loans", INT),
    ("previous_defaults", INT),
    ("on_time_payments", INT),
    ("late_payments", INT),
    ("debt_to_income_ratio", DOUBLE),
    ("reported_at", TS),
)

LOAN_APPLICATIONS = _schema(
    ("applicant_id", STRING),
    ("applicant_name", STRING),
    ("age", INT),
    ("gender", STRING),
    ("state", STRING),
    ("employment_type", STRING),
    ("employment_years", INT),
    ("annual_income", LONG),
    ("loan_amount", LONG),
    ("loan_purpose", STRING),
    ("loan_tenure_months", INT),
    ("loan_grade", STRING),
    ("credit_score", INT),
    ("existing_loans", INT),
    ("missed_payments", INT),
    ("collateral_value", DOUBLE),
    ("bank", STRING),
    ("submitted_at", TS),
)

FORM_RECEIPTS = _schema(
    ("receipt_id", LONG),
    ("application_id", STRING),
    ("applicant_id", LONG),
    ("received_at", TS),
)

#: Source table name -> declared schema.
SOURCE_SCHEMAS = {
    "loan_applicants": LOAN_APPLICANTS,
    "loan_details": LOAN_DETAILS,
    "loan_history": LOAN_HISTORY,
    "loan_applications": LOAN_APPLICATIONS,
    "form_receipts": FORM_RECEIPTS,
}

#: The three portfolio tables, in join order.
PORTFOLIO_TABLES = ("loan_applicants", "loan_details", "loan_history")

APPLICANT_COLUMNS = [f.name for f in LOAN_APPLICANTS.fields]
LOAN_COLUMNS = [f.name for f in LOAN_DETAILS.fields]
HISTORY_COLUMNS = [f.name for f in LOAN_HISTORY.fields]

#: Portfolio row layout: applicant columns, then loan and history columns
#: without the repeated key.
PORTFOLIO_COLUMNS = (
    APPLICANT_COLUMNS
    + [c for c in LOAN_COLUMNS if c != "applicant_id"]
    + [c for c in HISTORY_COLUMNS if c != "applicant_id"]
)

#: The 13 numeric model features, in vector order.
NUMERIC_FEATURES = [
    "age",
    "income",
    "employment_years",
    "loan_amount",
    "loan_term",
    "interest_rate",
    "existing_loans",
    "credit_score",
    "previous_loans",
    "previous_defaults",
    "on_time_payments",
    "late_payments",
    "debt_to_income_ratio",
]

#: The four category features and the name of their coded column.
CATEGORY_FEATURES = {
    "gender": "gender_index",
    "employment_type": "employment_index",
    "education": "education_index",
    "loan_purpose": "purpose_index",
}

#: All 17 model inputs in vector order.
FEATURE_COLUMNS = NUMERIC_FEATURES + list(CATEGORY_FEATURES.values())

#: Feature names as reported (category features by their source column).
FEATURE_NAMES = NUMERIC_FEATURES + list(CATEGORY_FEATURES)

#: The 23 exported columns of a scored application form, in order.
SCORED_FORM_COLUMNS = [
    "applicant_id", "applicant_name", "age", "gender", "state", "employment_type", "employment_years",
    "annual_income", "loan_amount", "loan_purpose", "loan_tenure_months", "loan_grade", "credit_score",
    "existing_loans", "missed_payments", "monthly_emi", "dti_ratio", "ltv_ratio", "collateral_value",
    "bank", "risk_score", "risk_label", "default_flag",
]

#: Columns of the exported scoring results, in order.
RESULT_COLUMNS = [
    "applicant_id",
    "applicant_name",
    "age",
    "gender",
    "income",
    "employment_type",
    "credit_score",
    "loan_amount",
    "loan_purpose",
    "previous_defaults",
    "debt_to_income_ratio",
    "state",
    "risk_label",
    "predicted_risk",
]


def _result_schema() -> T.StructType:
    types = {f.name: f.dataType for s in (LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY) for f in s.fields}
    return T.StructType([T.StructField(c, types.get(c, STRING), True) for c in RESULT_COLUMNS])


#: Types of the exported scoring results.
RESULT_SCHEMA = _result_schema()
