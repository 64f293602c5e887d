"""Prediction error analysis: summaries, series in arrival order, outliers and standard errors.

A result has a unique ``msg_offset``, a ``true_value``, a ``predicted_value`` and an ``airline``.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import squared_error
from fareline.operators.profiles import compute_summaries
from fareline.operators.running import (
    Span,
    materialize_sequence,
    number_rows,
    with_rolling_mean,
)
from fareline.operators.splits import generate_seed
from fareline.workspace import materialize_with_aggregates

ABSOLUTE_ERROR = "abs(predicted_value - true_value)"
SQUARED_ERROR = squared_error("true_value", "predicted_value")

# Each row appears in a resample Poisson(1) times; the probability of exceeding this cap is 1e-17.
_MAX_POISSON_COUNT = 18


def summarize_errors(results_df: DataFrame) -> DataFrame:
    """Compute MSE and MAE overall (scope ``all``) and per airline in a single pass."""
    zero_count_df = results_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS n"
    )
    sums = {
        "n": "count(*)",
        "squared": f"sum({SQUARED_ERROR})",
        "absolute": f"sum({ABSOLUTE_ERROR})",
    }
    airline_sums_df = results_df.groupBy("airline").agg(*to_aliased_columns(sums))
    scoped_df = airline_sums_df.unionByName(
        zero_count_df, allowMissingColumns=True
    ).selectExpr("stack(2, 'all', '', 'airline', airline) AS (scope, airline)", *sums)
    means = {
        "n": "sum(n)",
        "mse": "sum(squared) / sum(n)",
        "mae": "sum(absolute) / sum(n)",
    }
    return (
        scoped_df.filter("airline IS NOT NULL")
        .groupBy("scope", "airline")
        .agg(*to_aliased_columns(means))
    )


def get_largest_errors(results_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top results by absolute error with ``error_rank``, breaking ties by offset."""
    order_by = [desc("abs_error"), "msg_offset"]
    top_errors_df = (
        results_df.withColumn("abs_error", expr(ABSOLUTE_ERROR))
        .orderBy(*order_by)
        .limit(limit)
    )
    return top_errors_df.withColumn(
        "error_rank", row_number().over(Window.orderBy(*order_by))
    )


def get_latest_per_airline(results_df: DataFrame, limit: int) -> DataFrame:
    """Return each airline's latest results, ranked by ``recency`` and limited before the shuffle."""
    recency_window = Window.partitionBy("airline").orderBy(desc("msg_offset"))
    ranked_df = results_df.withColumn("recency", row_number().over(recency_window))
    return ranked_df.filter(f"airline IS NOT NULL AND recency <= {limit}")


def build_prediction_series(results_df: DataFrame, window_size: int = 100) -> DataFrame:
    """Add row number ``seq_no`` and ``recent_mae``, the rolling MAE over ``window_size`` rows."""
    materialized_df, bounds = materialize_sequence(
        results_df.select("msg_offset", "true_value", "predicted_value"), "msg_offset"
    )
    numbered_df = number_rows(materialized_df, "msg_offset", "seq_no", bounds)
    return with_rolling_mean(
        numbered_df, "seq_no", ABSOLUTE_ERROR, "recent_mae", window_size
    )


def downsample_error_series(errors_df: DataFrame, num_points: int = 200) -> DataFrame:
    """Downsample ``sq_error`` into equal-sized buckets, keeping the min, mean and max of each."""
    materialized_df, stats = materialize_with_aggregates(
        errors_df, {**Span.figures("msg_offset"), "n": "count(*)"}
    )
    numbered_df = number_rows(
        materialized_df, "msg_offset", "seq_no", Span(stats["first"], stats["last"])
    )
    bucket = expr(
        f"int({num_points} * (seq_no - 1) div {max(stats['n'], 1)}) AS point_no"
    )
    aggregates = {
        "n": "count(*)",
        "first_offset": "min(msg_offset)",
        "last_offset": "max(msg_offset)",
        "min_error": "min(sq_error)",
        "mean_error": "avg(sq_error)",
        "max_error": "max(sq_error)",
    }
    return numbered_df.groupBy(bucket).agg(*to_aliased_columns(aggregates))


def bootstrap_standard_errors(
    results_df: DataFrame, num_resamples: int = 200, seed: int | None = None
) -> DataFrame:
    """Compute MSE, MAE and their standard errors using a single-pass Poisson bootstrap.

    Row weights come from a seeded hash of the offset and resample number, so task retries are
    deterministic. Each task shuffles only one row of partial sums per resample. Resample 0 is the
    original sample.
    """
    seed = generate_seed() if seed is None else seed
    losses_df = results_df.selectExpr(
        f"xxhash64({seed}L, msg_offset) AS source",
        f"{SQUARED_ERROR} AS squared",
        f"{ABSOLUTE_ERROR} AS absolute",
    )
    draws_df = losses_df.selectExpr(
        "*", f"explode(sequence(0, {num_resamples})) AS resample"
    ).selectExpr("*", "shiftrightunsigned(xxhash64(source, resample), 11) AS draw")
    weighted_df = draws_df.withColumn(
        "copies", expr(f"IF(resample = 0, 1, {_poisson_count_expr('draw')})")
    )
    means_df = weighted_df.groupBy("resample").agg(
        F.sum("copies").alias("n"),
        expr("try_divide(sum(copies * squared), sum(copies)) AS MSE"),
        expr("try_divide(sum(copies * absolute), sum(copies)) AS MAE"),
    )
    summaries = (
        {
            "metric": f"'{metric}'",
            "n": "coalesce(max(n) FILTER (WHERE resample = 0), 0)",
            "estimate": f"max({metric}) FILTER (WHERE resample = 0)",
            "std_error": f"stddev_samp({metric}) FILTER (WHERE resample > 0)",
        }
        for metric in ("MSE", "MAE")
    )
    return compute_summaries(means_df, summaries)


def _poisson_count_expr(uniform_col: str) -> str:
    """Return a SQL expression that maps a uniform 53-bit integer to a Poisson(1) count."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    when_clauses = " ".join(
        f"WHEN {uniform_col} < {int(cumulative_prob * 2**53)} THEN {count}"
        for count, cumulative_prob in enumerate(itertools.accumulate(probabilities))
    )
    return f"CASE {when_clauses} ELSE {_MAX_POISSON_COUNT} END"
