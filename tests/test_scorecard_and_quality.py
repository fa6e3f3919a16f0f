"""Scorecard and source-quality queries against their plain-SQL statements."""

from __future__ import annotations

import pytest

from lendwise.plans import data_quality as dq
from lendwise.plans import scorecard_reports as sc
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (sc.application_ratios, sc.APPLICATION_RATIOS_SQL),
    (sc.scorecard_points, sc.SCORECARD_POINTS_SQL),
    (sc.scorecard_distribution, sc.SCORECARD_DISTRIBUTION_SQL),
    (sc.default_rate, sc.DEFAULT_RATE_SQL),
    (sc.scorecard_by_state, sc.SCORECARD_BY_STATE_SQL),
    (sc.scorecard_by_bank, sc.SCORECARD_BY_BANK_SQL),
    (sc.default_rate_by_purpose, sc.DEFAULT_RATE_BY_PURPOSE_SQL),
    (sc.risk_score_histogram, sc.RISK_SCORE_HISTOGRAM_SQL),
    (sc.loan_grade_vs_band, sc.LOAN_GRADE_VS_BAND_SQL),
    (sc.top_dti_applications, sc.TOP_DTI_APPLICATIONS_SQL),
    (sc.duplicate_application_forms, sc.DUPLICATE_APPLICATION_FORMS_SQL),
    (sc.scorecard_exposure_by_region, sc.SCORECARD_EXPOSURE_BY_REGION_SQL),
    (dq.duplicate_source_rows, dq.DUPLICATE_SOURCE_ROWS_SQL),
    (dq.history_report_conflicts, dq.HISTORY_REPORT_CONFLICTS_SQL),
    (dq.category_spelling_variants, dq.CATEGORY_SPELLING_VARIANTS_SQL),
    (dq.source_null_profile, dq.SOURCE_NULL_PROFILE_SQL),
    (dq.table_row_counts, dq.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, tables_root, query, sql, scale):
    folder = f"{tables_root}/{scale}"
    got = rows_of_spark(query(spark, folder))
    want = rows_of_sql(duck(folder), sql)
    assert_same_rows(got, want)


def test_distribution_is_ordered(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    got = rows_of_spark(sc.scorecard_distribution(spark, folder))
    want = rows_of_sql(duck(folder), sc.SCORECARD_DISTRIBUTION_SQL)
    assert_same_rows(got, want, ordered=True)


def test_null_key_fails_validation(spark, tables_root, scratch_dir):
    from pyspark.sql import functions as F

    from lendwise.sources.tables import read_table

    folder = f"{tables_root}/sf0.001"
    for name in ("loan_applicants", "loan_details", "loan_history"):
        df = read_table(spark, folder, name)
        if name == "loan_history":
            # One made-up report whose key went missing in the extract.
            df = df.unionByName(df.limit(1).withColumn("applicant_id", F.lit(None).cast("long")))
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(dq.ValidationError, match="loan_history.applicant_id"):
        dq.source_null_profile(spark, scratch_dir)
