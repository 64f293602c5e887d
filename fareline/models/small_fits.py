"""Closed-form regressions with one or two features, computed with Spark's built-in aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import (
    error_metric_exprs,
    finite_or_null,
    is_finite,
    literal,
)
from fareline.operators.lookup import Lookup
from fareline.operators.cleaning import drop_nulls
from fareline.operators.profiles import compute_summaries
from fareline.workspace import compute_aggregates

ROUTE_COLUMNS = ("source_city", "destination_city", "class")

# A route is fitted only if it has at least this many fares and its features are not collinear.
MIN_ROUTE_FARES = 10
MAX_SQUARED_CORRELATION = 0.9999


def fit_univariate_regressions(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit a least-squares line on each feature's finite values; return coefficients and errors."""
    points_df = df.filter(col(target).isNotNull()).selectExpr(
        target, *(f"double({finite_or_null(name)}) AS {name}" for name in features)
    )
    coefficients_by_feature = compute_aggregates(
        points_df,
        {
            x: f"IF(min({x}) < max({x}),"
            f" array(regr_slope({target}, {x}), regr_intercept({target}, {x})), array(NULL, NULL))"
            for x in features
        },
    )
    summaries = []
    for x, coefficients in coefficients_by_feature.items():
        slope, intercept = map(literal, coefficients)
        metric_exprs = error_metric_exprs(target, f"{intercept} + {slope} * {x}")
        summaries.append(
            {
                "feature": f"'{x}'",
                "n": f"count({x})",
                "slope": slope,
                "intercept": intercept,
                "mse": metric_exprs["mse"],
                "mae": metric_exprs["mae"],
            }
        )
    return compute_summaries(points_df, summaries)


def fit_route_models(fares_df: DataFrame) -> DataFrame:
    """Regress price on duration and days left, with an intercept, for each route and class.

    Covariances are partially aggregated before the shuffle, so no task holds an entire group.
    """
    valid_df = drop_nulls(
        fares_df.select(*ROUTE_COLUMNS, "duration", "days_left", "price")
    )
    valid_df = valid_df.filter(is_finite("duration"))
    agg_exprs = {
        "n": "count(*)",
        "both_vary": "min(duration) < max(duration) AND min(days_left) < max(days_left)",
        "mean_hours": "avg(duration)",
        "mean_days": "avg(days_left)",
        "mean_price": "avg(price)",
        "hours_hours": "var_pop(duration)",
        "days_days": "var_pop(days_left)",
        "hours_days": "covar_pop(duration, days_left)",
        "hours_price": "covar_pop(duration, price)",
        "days_price": "covar_pop(days_left, price)",
    }
    is_solvable = (
        f"n >= {MIN_ROUTE_FARES} AND both_vary"
        f" AND hours_days * hours_days <= {MAX_SQUARED_CORRELATION}D * hours_hours * days_days"
    )
    determinant = (
        f"IF({is_solvable}, hours_hours * days_days - hours_days * hours_days, NULL)"
    )
    per_hour = (
        f"try_divide(hours_price * days_days - days_price * hours_days, {determinant})"
    )
    per_day = f"try_divide(days_price * hours_hours - hours_price * hours_days, {determinant})"
    models_df = (
        valid_df.groupBy(*ROUTE_COLUMNS)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", f"{per_hour} AS per_hour", f"{per_day} AS per_day")
        .selectExpr(
            *ROUTE_COLUMNS,
            "n",
            "mean_price - per_hour * mean_hours - per_day * mean_days AS intercept",
            "per_hour",
            "per_day",
        )
    )
    metric_exprs = error_metric_exprs(
        "price", "intercept + per_hour * duration + per_day * days_left"
    )
    joined_df = Lookup.of(models_df, ROUTE_COLUMNS).attach(valid_df)
    return joined_df.groupBy(*models_df.columns).agg(
        expr(f"{metric_exprs['mae']} AS mae")
    )
