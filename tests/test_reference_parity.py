"""Every job that has reference SQL returns the same columns and the same rows as that SQL."""

from __future__ import annotations

import pytest

from epiframe.plans import queries as q
from epiframe.plans import reference_sql as sql
from tests.conftest import assert_same_rows, data_dir, duck_for, duck_rows, rows_of

CASES = {
    "extract_ingest": sql.EXTRACT_INGEST,
    "clean_snapshot": sql.CLEAN_SNAPSHOT,
    "star_schema_build": sql.STAR_SCHEMA_BUILD,
    "measure_cast_failures": sql.MEASURE_CAST_FAILURES,
    "profile_sorted_rows": sql.PROFILE_SORTED_ROWS,
    "profile_distinct_names": sql.PROFILE_DISTINCT_NAMES,
    "profile_bad_characters": sql.PROFILE_BAD_CHARACTERS,
    "profile_null_count": sql.PROFILE_NULL_COUNT,
    "profile_value_frequency": sql.PROFILE_VALUE_FREQUENCY,
    "profile_corrupt_labels": sql.PROFILE_CORRUPT_LABELS,
    "profile_label_code_frequency": sql.PROFILE_LABEL_CODE_FREQUENCY,
    "cleaning_verification": sql.CLEANING_VERIFICATION,
    "clean_country_aliases": sql.CLEAN_COUNTRY_ALIASES,
    "clean_uppercase": sql.CLEAN_UPPERCASE,
    "clean_age_labels": sql.CLEAN_AGE_LABELS,
    "clean_age_labels_corrected": sql.CLEAN_AGE_LABELS_CORRECTED,
    "dim_country": sql.DIM_COUNTRY,
    "dim_date": sql.DIM_DATE,
    "dim_age": sql.DIM_AGE,
    "dim_sex": sql.DIM_SEX,
    "natural_key_ambiguity": sql.NATURAL_KEY_AMBIGUITY,
    "check_row_counts": sql.CHECK_ROW_COUNTS,
    "check_orphan_keys": sql.CHECK_ORPHAN_KEYS,
    "analysis_base": sql.ANALYSIS_BASE,
    "quality_audit": sql.QUALITY_AUDIT,
    "preload_quality_audit": sql.PRELOAD_QUALITY_AUDIT,
    "quality_flag_counts": sql.QUALITY_FLAG_COUNTS,
    "hospitalised_rows": sql.HOSPITALISED_ROWS,
    "country_summary": sql.COUNTRY_SUMMARY,
    "country_summary_topline": sql.COUNTRY_SUMMARY_TOPLINE,
    "weekly_trend": sql.WEEKLY_TREND,
    "weekly_trend_strict": sql.WEEKLY_TREND_STRICT,
    "cfr_by_age": sql.CFR_BY_AGE,
    "health_worker_impact": sql.HEALTH_WORKER_IMPACT,
    "hospitalization_by_age": sql.HOSPITALIZATION_BY_AGE,
    "positivity_rate": sql.POSITIVITY_RATE,
    "regional_summary": sql.REGIONAL_SUMMARY,
    "regional_summary_approx": sql.REGIONAL_SUMMARY,
    "sex_comparison": sql.SEX_COMPARISON,
    "top_deaths": sql.TOP_DEATHS,
    "rolling_average": sql.ROLLING_AVERAGE,
    "rolling_average_fractional": sql.ROLLING_AVERAGE_FRACTIONAL,
    "wow_growth": sql.WOW_GROWTH,
    "peak_week": sql.PEAK_WEEK,
    "yoy_comparison": sql.YOY_COMPARISON,
    "cumulative_totals": sql.CUMULATIVE_TOTALS,
    "reporting_completeness": sql.REPORTING_COMPLETENESS,
    "reporting_gap": sql.REPORTING_GAP,
    "missing_report_weeks": sql.MISSING_REPORT_WEEKS,
    "cumulative_total_reconciliation": sql.CUMULATIVE_TOTAL_RECONCILIATION,
    "sex_reporting_gap": sql.SEX_REPORTING_GAP,
    "age_band_coverage": sql.AGE_BAND_COVERAGE,
    "regional_weekly_trend": sql.REGIONAL_WEEKLY_TREND,
    "country_scorecard": sql.COUNTRY_SCORECARD,
    "natural_key_duplicates": sql.NATURAL_KEY_DUPLICATES,
    "outbreak_episodes": sql.OUTBREAK_EPISODES,
    "situation_report": sql.SITUATION_REPORT,
    "regional_rollup": sql.REGIONAL_ROLLUP,
    "name_fix_candidates": sql.NAME_FIX_CANDIDATES,
    "resubmission_latest": sql.RESUBMISSION_LATEST,
    "figures_as_of": sql.FIGURES_AS_OF,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    df = getattr(q, name)(spark, path)
    names, expected = duck_rows(duck_for(path), CASES[name])
    assert df.columns == names
    assert_same_rows(rows_of(df), expected)
