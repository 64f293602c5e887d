"""Queries for monitoring prediction errors, price distributions and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.names import to_aliased_columns
from fareline.operators import cleaning, drift, errors, profiles
from fareline.operators.density import compute_density_curves
from fareline.operators.histogram import compute_histograms
from fareline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from fareline.sources import messages
from fareline.sources.catalog import read_messages, read_table


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.results(read_messages(spark, data_dir, "result_messages"))


def eval_mse_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and MAE for the stored predictions, overall and per airline.

    Errors are recomputed from the actual and predicted prices, ignoring the error reported in
    each message.
    """
    return errors.summarize_errors(_read_results(spark, data_dir))


def bootstrap_error_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and MAE with standard errors from 200 bootstrap resamples of the predictions.

    A difference between two models of less than about twice ``std_error`` is not significant.
    """
    return errors.bootstrap_standard_errors(_read_results(spark, data_dir))


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices in arrival order with a 100-row rolling MAE.

    The rolling MAE reveals model degradation much earlier than the overall mean.
    """
    return errors.build_prediction_series(_read_results(spark, data_dir)).select(
        "msg_offset", "seq_no", "true_value", "predicted_value", "recent_mae"
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 predictions with the largest absolute error.

    Many are caused by mistyped prices, so the result also identifies records to correct.
    """
    return errors.get_largest_errors(_read_results(spark, data_dir)).select(
        "error_rank",
        "msg_offset",
        "airline",
        "true_value",
        "predicted_value",
        "abs_error",
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored predictions per airline."""
    return profiles.value_counts(_read_results(spark, data_dir), "airline")


def error_series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the squared error series to 200 chart points while preserving spikes.

    Each error falls into one bucket, and each point reports its bucket's minimum, mean and maximum.
    """
    metric_messages_df = read_messages(spark, data_dir, "metric_messages")
    return errors.downsample_error_series(
        messages.extract_squared_errors(metric_messages_df)
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 15 equal-width bins for each airline.

    Bins span each airline's own price range. Empty bins are included so that charts show the gaps.
    """
    return compute_histograms(
        read_table(spark, data_dir, "fares"), "price", ["airline"]
    )


def price_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the price density per class, with error within 1% of the exact curve's peak."""
    return compute_density_curves(
        read_table(spark, data_dir, "fares"), "price", ["class"], exact=False
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's price range and approximate 10th, 50th and 90th percentiles.

    Unlike histogram bins, these percentiles are robust to outliers such as a mistyped price.
    """
    route_columns = ["source_city", "destination_city"]
    aggregates = {
        "n": "count(*)",
        "min_price": "min(price)",
        **profiles.quantile_aggregates("price", {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
        "max_price": "max(price)",
    }
    prices_df = cleaning.drop_nulls(
        read_table(spark, data_dir, "fares").select(*route_columns, "price")
    )
    return prices_df.groupBy(*route_columns).agg(*to_aliased_columns(aggregates))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the live and training distributions of each column.

    The distance ranges from 0 (identical) to 1 (disjoint). An increase indicates that the model
    needs retraining.
    """
    live_df = messages.extract_offers(
        read_messages(spark, data_dir, "fare_messages"),
        (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS),
    )
    train_df = read_table(spark, data_dir, "fares")
    return drift.compute_distribution_distances(
        train_df, live_df, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of category values in live offers that are absent from the stored fares.

    The batch model treats all unseen values the same, so a high rate means its encoding is stale.
    """
    live_df = messages.extract_offers(
        read_messages(spark, data_dir, "fare_messages"), CATEGORICAL_COLUMNS
    )
    return drift.compute_unseen_rates(
        read_table(spark, data_dir, "fares"), live_df, CATEGORICAL_COLUMNS
    )
