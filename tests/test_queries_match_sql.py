"""Tests that every deterministic query matches its reference SQL on typical, edge-case and nearly empty tables."""

import pytest

from kerbside.plans import (
    demand,
    demand_sql,
    live,
    live_sql,
    surcharge,
    surcharge_sql,
    trips,
    trips_sql,
    zones,
    zones_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.plans import UNSCALABLE_OPERATORS, recorded_plans

REFERENCE_QUERIES = {
    trips.trip_csv_ingest: trips_sql.ACCEPTED_LINES,
    trips.trip_csv_rejects: trips_sql.REJECTED_LINES,
    trips.trip_csv_schema_inference: trips_sql.COLUMN_TYPES,
    trips.trip_quality_report: trips_sql.FLEET_QUALITY,
    trips.demand_features: trips_sql.DEMAND_FEATURES,
    trips.surcharge_features: trips_sql.SURCHARGE_FEATURES,
    trips.holdout_split: trips_sql.SPLIT_ASSIGNMENTS,
    trips.surcharge_unseen_rows: trips_sql.UNSEEN_TEST_ROWS,
    trips.first_trips: trips_sql.FIRST_TRIPS,
    zones.zone_assign: zones_sql.ZONE_LABELS,
    zones.zoned_trips_sql: zones_sql.FRIDAY_EVENING_COUNTS,
    zones.zoned_trips_upsert: zones_sql.CORRECTED_TRIPS,
    zones.occupied_zones: zones_sql.ZONE_EXTENTS,
    zones.zone_fit: zones_sql.FITTED_ZONES,
    zones.zone_fit_history: zones_sql.FIT_HISTORY,
    zones.zone_count_sweep: zones_sql.COST_BY_ZONE_COUNT,
    zones.zone_refit_until_stable: zones_sql.CONVERGED_ZONES,
    zones.zone_refit_crosswalk: zones_sql.ZONE_CROSSWALK,
    zones.zone_centroid_update: zones_sql.UPDATED_CENTRES,
    zones.zone_holdout_means: zones_sql.HOLDOUT_MEANS,
    zones.zone_separation: zones_sql.ZONE_SEPARATION,
    zones.zone_outlier_pickups: zones_sql.OUTLIER_PICKUPS,
    zones.fullest_zone_trips: zones_sql.BUSIEST_ZONE_TRIPS,
    zones.trips_with_stored_labels: zones_sql.LABELLED_TRIPS,
    zones.zone_first_seeds: zones_sql.FIRST_SEEDS,
    zones.fitted_zone_labels: zones_sql.FITTED_LABELS,
    zones.holdout_zone_labels: zones_sql.HOLDOUT_LABELS,
    demand.demand_model_counts: demand_sql.MODEL_COUNTS,
    demand.demand_model_merge: demand_sql.MERGED_COUNTS,
    demand.demand_model_corrections: demand_sql.CORRECTED_COUNTS,
    demand.demand_likelihoods: demand_sql.LIKELIHOODS,
    demand.demand_score_grid: demand_sql.SCORE_GRID,
    demand.demand_request_answers: demand_sql.REQUEST_ANSWERS,
    demand.demand_answers_as_of: demand_sql.ANSWERS_AS_OF,
    demand.demand_nearby_hotspot: demand_sql.NEARBY_HOTSPOTS,
    demand.demand_minute_hotspots: demand_sql.MINUTE_HOTSPOTS,
    demand.observed_top_zones: demand_sql.OBSERVED_TOP_ZONES,
    demand.demand_expected_vs_observed: demand_sql.EXPECTED_AND_OBSERVED,
    demand.demand_drift: demand_sql.ZONE_DRIFT,
    demand.demand_holdout_predictions: demand_sql.HOLDOUT_PREDICTIONS,
    demand.demand_top_three_accuracy: demand_sql.TOP_THREE_ACCURACY,
    demand.demand_zone_precision_recall: demand_sql.ZONE_PRECISION_RECALL,
    demand.demand_baseline_comparison: demand_sql.BASELINE_ACCURACY,
    demand.demand_cross_validation: demand_sql.WEEKLY_CROSS_VALIDATION,
    demand.demand_rolling_backtest: demand_sql.DAILY_BACKTEST,
    demand.demand_vocabulary: demand_sql.VOCABULARY_SIZES,
    surcharge.surcharge_gradient_descent: surcharge_sql.DESCENT_HISTORY,
    surcharge.surcharge_log_loss: surcharge_sql.LOSS_BY_DATASET,
    surcharge.surcharge_gradient: surcharge_sql.SUMMED_GRADIENT,
    surcharge.surcharge_training_error: surcharge_sql.TRAINING_OUTCOMES,
    surcharge.surcharge_binary_predictions: surcharge_sql.BINARY_PREDICTIONS,
    surcharge.surcharge_confusion: surcharge_sql.CONFUSION_TABLE,
    surcharge.surcharge_misclassified: surcharge_sql.MISCLASSIFIED_TRIPS,
    surcharge.surcharge_auc: surcharge_sql.AREA_UNDER_ROC,
    surcharge.surcharge_threshold_sweep: surcharge_sql.THRESHOLD_OUTCOMES,
    surcharge.surcharge_calibration: surcharge_sql.CALIBRATION_BINS,
    surcharge.surcharge_accuracy_by_zone: surcharge_sql.ACCURACY_BY_ZONE,
    surcharge.surcharge_model_comparison: surcharge_sql.MODEL_COMPARISON,
    surcharge.surcharge_text_pairs: surcharge_sql.PREDICTED_PAIRS,
    surcharge.surcharge_matches: surcharge_sql.CORRECTLY_CLASSIFIED_TRIPS,
    surcharge.surcharge_binary_pairs: surcharge_sql.BINARY_PAIRS,
    live.stream_csv_ingest: live_sql.UPLOAD_LEDGER,
    live.stream_zone_labels: live_sql.LABELLED_FEED,
    live.stream_zone_demand: live_sql.WINDOW_COUNTS,
    live.stream_demand_hotspots: live_sql.CURRENT_TOP_ZONES,
    live.stream_request_answers: live_sql.ANSWERED_REQUESTS,
    live.stream_request_outcomes: live_sql.REQUEST_OUTCOMES,
    live.stream_surcharge_scoring: live_sql.DAILY_ACCURACY,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    with recorded_plans(spark) as plans:
        assert_matches_sql(query(spark, data_dir), REFERENCE_QUERIES[query], data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
