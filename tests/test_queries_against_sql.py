"""Compare each query that has a SQL equivalent against its reference SQL in DuckDB."""

import pytest

from fareline.queries import (
    encoding,
    encoding_sql,
    jobs,
    jobs_sql,
    layers,
    layers_sql,
    monitoring,
    monitoring_sql,
    regression,
    regression_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    jobs.lakehouse_layers_job: jobs_sql.GOLD_TABLE,
    jobs.run_log_report_job: jobs_sql.CONFIG_MEANS,
    layers.csv_scan_inferred: layers_sql.INFERRED_TYPES,
    layers.csv_scan_strings: layers_sql.DELIVERED_TEXT,
    layers.typed_cast: layers_sql.TYPED_ROWS,
    layers.bronze_layer: layers_sql.BRONZE_TABLE,
    layers.silver_layer: layers_sql.SILVER_TABLE,
    layers.drop_null_rows: layers_sql.FARES_WITH_REQUIRED_FIELDS,
    layers.gold_layer: layers_sql.GOLD_FARES,
    layers.schema_merge_overwrite: layers_sql.MERGED_LAYER,
    layers.csv_quarantine: layers_sql.REJECTED_LINES,
    layers.layer_row_audit: layers_sql.LAYER_COUNTS,
    layers.stream_csv_ingest: layers_sql.INGESTED_SILVER,
    layers.silver_upsert: layers_sql.CURRENT_FARES,
    encoding.frequency_dictionary: encoding_sql.FREQUENCY_DICTIONARY,
    encoding.frequency_index: encoding_sql.FREQUENCY_CODED_FARES,
    encoding.label_frequency_index: encoding_sql.PRICE_LABELS,
    encoding.first_seen_index: encoding_sql.FIRST_SEEN_CODED_FARES,
    encoding.standard_scale: encoding_sql.SCALED_MEASURES,
    encoding.assemble_features: encoding_sql.FEATURE_VECTORS,
    encoding.train_fitted_features: encoding_sql.TRAIN_FITTED_FEATURES,
    encoding.dictionary_merge: encoding_sql.MERGED_DICTIONARY,
    encoding.code_conflict_audit: encoding_sql.CODE_CONFLICTS,
    encoding.frequency_code_shift: encoding_sql.CODE_SHIFTS,
    encoding.hash_split: encoding_sql.HASH_SPLIT,
    regression.linear_fit: regression_sql.STRAIGHT_LINES,
    regression.ols_sufficient_stats: regression_sql.SUMS_OF_PRODUCTS,
    regression.running_regression: regression_sql.RUNNING_LINE,
    regression.route_models: regression_sql.ROUTE_MODELS,
    streams.stream_json_scan: streams_sql.TYPED_OFFERS,
    streams.quarantine_bad_json: streams_sql.REJECTED_MESSAGES,
    streams.stream_start_position: streams_sql.CONSUMED_RANGES,
    streams.stream_encode_job: streams_sql.ENCODED_OFFERS,
    streams.stream_first_seen: streams_sql.FIRST_SEEN_DICTIONARY,
    streams.stream_flight_trends: streams_sql.FLIGHT_TRENDS,
    streams.stream_monitor_job: streams_sql.MONITOR_PANELS,
    streams.last_predictions: streams_sql.LATEST_PREDICTIONS,
    streams.stream_category_counts: monitoring_sql.AIRLINE_COUNTS,
    streams.error_series: streams_sql.ERROR_SERIES,
    streams.stream_hourly_error: streams_sql.HOURLY_ERRORS,
    streams.stream_topic_health: streams_sql.TOPIC_HEALTH,
    monitoring.eval_mse_mae: monitoring_sql.ERROR_SUMMARY,
    monitoring.prediction_series: monitoring_sql.PREDICTION_SERIES,
    monitoring.largest_errors: monitoring_sql.LARGEST_ERRORS,
    monitoring.category_counts: monitoring_sql.AIRLINE_COUNTS,
    monitoring.error_series_overview: monitoring_sql.ERROR_OVERVIEW,
    monitoring.price_histogram: monitoring_sql.PRICE_HISTOGRAMS,
    monitoring.feature_drift: monitoring_sql.DISTRIBUTION_DISTANCES,
    monitoring.unseen_category_rates: monitoring_sql.UNSEEN_RATES,
    runs.parse_run_log: runs_sql.LOGGED_RUNS,
    runs.run_means: runs_sql.RUN_MEANS,
    runs.kde_density: runs_sql.DENSITY_CURVES,
    runs.run_config_comparison: runs_sql.CONFIG_COMPARISON,
    runs.metrics_table: runs_sql.CURRENT_METRICS,
    runs.best_runs: runs_sql.BEST_RUNS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, answer, tables):
    expected = tables.sql(SQL_BY_QUERY[query])
    assert answer.schema.names == expected.schema.names
    assert_same_rows(answer.to_pylist(), expected.to_pylist())
