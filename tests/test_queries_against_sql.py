"""Tests that every query with a SQL equivalent matches DuckDB's result on sample and edge-case tables."""

import pytest

from gridseer.queries import (
    features,
    features_sql,
    linear,
    linear_sql,
    quality,
    quality_sql,
    resampling,
    resampling_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import SMALL_LIMITS_CONF, assert_same_rows, configured, run_sql

SQL_BY_QUERY = {
    features.load_region_panel: features_sql.PANEL,
    features.cell_slot_means: features_sql.CELL_SLOT_MEANS,
    features.cell_weekday_means: features_sql.CELL_WEEKDAY_MEANS,
    features.cell_weather_means: features_sql.CELL_WEATHER_MEANS,
    features.cell_profile: features_sql.CELL_PROFILE,
    features.basic_features: features_sql.BASIC_FEATURES,
    features.region_split_dates: features_sql.REGION_SPLIT_DATES,
    features.temporal_split: features_sql.TEMPORAL_SPLIT,
    features.tier_means: features_sql.TIER_MEANS,
    features.district_lookup: features_sql.DISTRICT_LOOKUP,
    features.beta_fallback_features: features_sql.BETA_FALLBACK_FEATURES,
    features.alpha_fallback_features: features_sql.ALPHA_FALLBACK_FEATURES,
    features.unmatched_rows: features_sql.UNMATCHED_ROWS,
    features.training_table: features_sql.TRAINING_TABLE,
    features.training_row_positions: features_sql.TRAINING_ROW_POSITIONS,
    features.leak_free_training_table: features_sql.LEAK_FREE_TRAINING_TABLE,
    resampling.model_rows: resampling_sql.MODEL_ROWS,
    resampling.keyed_folds: resampling_sql.KEYED_FOLDS,
    resampling.fold_datasets: resampling_sql.FOLD_DATASETS,
    linear.feature_correlations: linear_sql.FEATURE_CORRELATIONS,
    scores.r2_by_fit: scores_sql.R2_BY_FIT,
    scores.district_errors: scores_sql.DISTRICT_ERRORS,
    scores.family_scores: scores_sql.FAMILY_SCORES,
    scores.best_family: scores_sql.BEST_FAMILY,
    scores.winner_model_paths: scores_sql.WINNER_MODEL_PATHS,
    scores.export_training_logs: scores_sql.TRAINING_LOG_LINES,
    scores.read_log_archive: scores_sql.LOG_ARCHIVE_LINES,
    scores.score_trend: scores_sql.SCORE_TREND,
    quality.observation_quality_report: quality_sql.OBSERVATION_QUALITY_REPORT,
    quality.repeated_key_report: quality_sql.REPEATED_KEY_REPORT,
    quality.tier_coverage: quality_sql.TIER_COVERAGE,
    quality.cell_history_coverage: quality_sql.CELL_HISTORY_COVERAGE,
    upkeep.upsert_observations: upkeep_sql.CURRENT_OBSERVATIONS,
    upkeep.slide_cell_statistics: upkeep_sql.ADVANCED_CELL_STATISTICS,
    upkeep.backfill_training_tables: upkeep_sql.BACKFILL_SUMMARY,
    streams.stream_panel_ingest: streams_sql.DAILY_VOLUME,
    streams.stream_observation_upserts: streams_sql.UPSERT_OUTCOMES,
    streams.stream_cell_statistics: streams_sql.RUNNING_CELL_STATISTICS,
    streams.stream_alpha_rate: streams_sql.ALPHA_RATES,
    streams.stream_family_accuracy: streams_sql.FAMILY_ACCURACY,
}

# These queries use a different physical plan for skewed cells, large lookup tables or groups that exceed the block size.
SIZE_DEPENDENT_QUERIES = [
    features.basic_features,
    features.tier_means,
    features.district_lookup,
    features.unmatched_rows,
    features.training_table,
    features.training_row_positions,
    features.leak_free_training_table,
    resampling.model_rows,
    scores.export_training_logs,
    upkeep.upsert_observations,
    streams.stream_alpha_rate,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, folder, query):
    assert_same_rows(query(spark, folder), run_sql(folder, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_size_limits_do_not_change_results(spark, awkward_folder, query):
    with configured(spark, SMALL_LIMITS_CONF):
        assert_same_rows(
            query(spark, awkward_folder), run_sql(awkward_folder, SQL_BY_QUERY[query])
        )
