"""Every job with a plain-SQL statement of its result agrees with DuckDB."""

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from strata.plans import jobs
from strata.plans import reference_sql as S

CASES = [
    (jobs.band_means, S.BAND_MEANS),
    (jobs.state_school_means, S.STATE_SCHOOL_MEANS),
    (jobs.yearly_conditional_means, S.YEARLY_MATH_MEANS),
    (jobs.state_school_pivot, S.STATE_SCHOOL_PIVOT),
    (jobs.region_indicators, S.REGION_INDICATORS),
    (jobs.income_band_order, S.INCOME_BAND_ORDER),
    (jobs.states_by_gap, S.STATES_BY_GAP),
    (jobs.top_candidates, S.TOP_CANDIDATES),
    (jobs.income_scores_by_year, S.INCOME_SCORES_BY_YEAR),
    (jobs.school_gap_by_year, S.SCHOOL_GAP_BY_YEAR),
    (jobs.raw_years_scan, S.RAW_YEARS),
    (jobs.raw_field_profile, S.RAW_FIELD_PROFILE),
    (jobs.delivery_check, S.DELIVERY_CHECK),
    (jobs.stacked_layouts, S.STACKED_LAYOUTS),
    (jobs.silver_rewrite_year, S.SILVER_REWRITE_2022),
    (jobs.gold_rewrite, S.INCOME_SCORES),
    (jobs.school_gap_by_path, S.SCHOOL_GAP_BY_PATH),
    (jobs.silver_latest_rows, S.SILVER_LATEST_ROWS),
    (jobs.silver_stored, S.SILVER_ROWS),
    (jobs.income_scores, S.INCOME_SCORES),
    (jobs.school_gap, S.SCHOOL_GAP),
    (jobs.yearly_gaps, S.YEARLY_GAPS),
    (jobs.reprocess_late_year, S.SILVER_AFTER_REPROCESS_2023),
    (jobs.silver_retention, S.SILVER_RETENTION),
    (jobs.silver_quarantine, S.SILVER_REJECTS),
    (jobs.income_band_codes, S.INCOME_BAND_CODES),
    (jobs.income_description_codes, S.INCOME_DESCRIPTION_CODES),
    (jobs.school_type_codes, S.SCHOOL_TYPE_CODES),
    (jobs.state_region_codes, S.STATE_REGION_CODES),
    (jobs.first_raw_lines, S.FIRST_RAW_LINES),
    (jobs.candidate_means_one_decimal, S.CANDIDATE_MEANS_ONE_DECIMAL),
    (jobs.candidate_means_two_decimals, S.CANDIDATE_MEANS_TWO_DECIMALS),
    (jobs.silver_summary, S.SILVER_SUMMARY),
    (jobs.income_report, S.INCOME_REPORT),
    (jobs.state_report, S.STATE_REPORT),
    (jobs.trend_report, S.TREND_REPORT),
    (jobs.income_chart_data, S.INCOME_CHART),
    (jobs.top_states_chart_data, S.TOP_STATES_CHART),
    (jobs.gap_trend_chart_data, S.GAP_TREND_CHART),
    (jobs.raw_as_text, S.RAW_AS_TEXT),
    (jobs.wide_renamed, S.WIDE_RENAMED),
    (jobs.raw_scores_typed, S.RAW_SCORES_TYPED),
    (jobs.raw_codes_typed, S.RAW_CODES_TYPED),
    (jobs.complete_raw_lines, S.COMPLETE_RAW_LINES),
    (jobs.valid_status_lines, S.VALID_STATUS_LINES),
    (jobs.wide_presence_columns, S.WIDE_PRESENCE_COLUMNS),
    (jobs.candidate_means, S.CANDIDATE_MEANS),
    (jobs.raw_row_means, S.RAW_ROW_MEANS),
    (jobs.state_gap_rank, S.STATE_GAP_RANK),
    (jobs.state_gap_rank_in_region, S.STATE_GAP_RANK_IN_REGION),
    (jobs.school_gap_change, S.SCHOOL_GAP_CHANGE),
    (jobs.school_gap_baseline, S.SCHOOL_GAP_BASELINE),
    (jobs.school_gap_since_base, S.SCHOOL_GAP_SINCE_BASE),
    (jobs.region_mean_gap, S.REGION_MEAN_GAP),
    (jobs.state_gap_deviation, S.STATE_GAP_DEVIATION),
    (jobs.band_shares, S.BAND_SHARES),
    (jobs.state_gap_trend, S.STATE_GAP_TREND),
    (jobs.city_school_gap, S.CITY_SCHOOL_GAP),
    (jobs.absence_by_day, S.ABSENCE_BY_DAY),
    (jobs.region_indicators_by_year, S.REGION_INDICATORS_BY_YEAR),
    (jobs.presence_vs_scores, S.PRESENCE_VS_SCORES),
    (jobs.candidate_places, S.CANDIDATE_PLACES),
    (jobs.school_gap_parts, S.SCHOOL_GAP_PARTS),
    (jobs.unlisted_codes, S.UNLISTED_CODES),
    (jobs.city_resources_stored, S.CITY_RESOURCES),
    (jobs.candidate_versions, S.CANDIDATE_VERSIONS),
    (jobs.gold_summary, S.SILVER_SUMS),
    (jobs.published_silver, S.SILVER_AS_PUBLISHED),
    (jobs.open_results, S.OPEN_RESULTS),
    (jobs.file_score_drift, S.FILE_SCORE_DRIFT),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    df = job(spark, path)
    names, expected = rows_of_duck(duck(path), sql)
    assert df.columns == names
    assert diff(rows_of_spark(df), expected) == []
