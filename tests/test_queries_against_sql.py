"""Tests comparing each SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tastegrid.queries import (
    exploration,
    feeds,
    loading,
    measuring,
    preparation,
    recommending,
)
from tests.compare import assert_same_table, run_sql, run_concurrently

REFERENCE_SQL_BY_QUERY = {
    loading.read_ratings: loading.ACCEPTED_RATINGS_SQL,
    loading.preview_ratings: loading.RATINGS_PREVIEW_SQL,
    loading.validate_rating_files: loading.FILE_VALIDATION_SQL,
    loading.read_catalog: loading.ACCEPTED_TITLES_SQL,
    loading.append_rating_files: loading.APPENDED_COUNTS_SQL,
    loading.merge_rating_events: loading.MERGED_RATINGS_SQL,
    loading.merge_catalog: loading.MERGED_TITLES_SQL,
    exploration.audit_ratings: exploration.DATA_QUALITY_COUNTS_SQL,
    exploration.matrix_summary: exploration.MATRIX_SHAPE_SQL,
    exploration.user_rating_stats: exploration.USER_STATS_SQL,
    exploration.item_rating_stats: exploration.ITEM_STATS_SQL,
    exploration.user_history: exploration.USER_HISTORY_SQL,
    exploration.user_item_lists: exploration.ITEM_LISTS_SQL,
    exploration.top_rated_per_user: exploration.TOP_RATED_SQL,
    exploration.top_rated_for_user: exploration.OWN_TOP_RATED_SQL,
    preparation.train_test_split: preparation.SPLIT_RATINGS_SQL,
    preparation.row_counts: preparation.SPLIT_SIZES_SQL,
    preparation.leave_last_out_split: preparation.LEAVE_LAST_OUT_SQL,
    preparation.cold_start_report: preparation.COLD_START_SQL,
    preparation.index_rating_matrix: preparation.MATRIX_INDICES_SQL,
    recommending.predict_requests: recommending.REQUEST_PREDICTIONS_SQL,
    recommending.score_all_items: recommending.SCORE_RANGES_SQL,
    recommending.rank_items_per_user: recommending.FULL_RANKINGS_SQL,
    recommending.recommend_all_users: recommending.TOP_ITEMS_SQL,
    recommending.recommend_for_user: recommending.OWN_TOP_ITEMS_SQL,
    recommending.recommend_unseen: recommending.TOP_UNSEEN_ITEMS_SQL,
    recommending.recommend_with_fallback: recommending.FALLBACK_RECOMMENDATIONS_SQL,
    recommending.recommend_users_for_items: recommending.TOP_USERS_SQL,
    recommending.explain_recommendations: recommending.EXPLANATIONS_SQL,
    recommending.similar_items: recommending.NEAREST_ITEMS_SQL,
    recommending.co_rated_items: recommending.CO_RATED_ITEMS_SQL,
    recommending.recommend_from_co_ratings: recommending.ITEM_BASED_RECOMMENDATIONS_SQL,
    recommending.recommend_from_similar_users: recommending.USER_BASED_RECOMMENDATIONS_SQL,
    measuring.model_summary: measuring.MODEL_COVERAGE_SQL,
    measuring.join_actual_predicted: measuring.RESIDUALS_SQL,
    measuring.prediction_error: measuring.ERROR_SUMMARY_SQL,
    measuring.error_by_user_activity: measuring.ERROR_BY_ACTIVITY_SQL,
    measuring.bias_baseline_error: measuring.BASELINE_ERRORS_SQL,
    measuring.rated_item_places: measuring.GROUND_TRUTH_RANKS_SQL,
    measuring.average_precision_per_user: measuring.AVERAGE_PRECISION_SQL,
    measuring.mean_average_precision: measuring.MEAN_AVERAGE_PRECISION_SQL,
    measuring.holdout_ranking_metrics: measuring.HOLDOUT_RANKING_SQL,
    measuring.error_by_genre: measuring.ERROR_BY_GENRE_SQL,
    measuring.prediction_calibration: measuring.CALIBRATION_SQL,
    measuring.compare_with_popularity: measuring.RANKER_COMPARISON_SQL,
    measuring.recommendation_exposure: measuring.EXPOSURE_SQL,
    feeds.stream_load_rating_files: feeds.LOADED_LINES_SQL,
    feeds.stream_current_ratings: feeds.CURRENT_RATINGS_SQL,
    feeds.stream_daily_error: feeds.DAILY_ERRORS_SQL,
    feeds.stream_trending_items: feeds.TRENDING_ITEMS_SQL,
    feeds.stream_request_outcomes: feeds.REQUEST_OUTCOMES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, query):
    results = run_concurrently(
        lambda data_dir: query(spark, data_dir).toArrow(),
        [small_dir, awkward_dir, empty_dir],
    )
    for data_dir, result in results.items():
        assert_same_table(result, run_sql(REFERENCE_SQL_BY_QUERY[query], data_dir))


@pytest.mark.parametrize(
    "query", [loading.preview_ratings, exploration.user_item_lists]
)
def test_ordered_queries_return_sorted_rows(spark, small_dir, query):
    keys = [row[0] for row in query(spark, small_dir).collect()]
    assert keys == sorted(keys)
