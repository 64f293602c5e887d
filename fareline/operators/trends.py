"""Expanding-window simple linear regression, computed from running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fareline.functions.names import to_column_map
from fareline.operators.running import (
    Aggregates,
    Span,
    compute_final_totals,
    flag_long_sequences,
    compute_running_totals,
)

# Sufficient statistics for the regression, mapped to their aggregate functions.
REGRESSION_STATS: Aggregates = {
    "n": "sum",
    "sum_x": "sum",
    "sum_y": "sum",
    "sum_xx": "sum",
    "sum_xy": "sum",
    "min_x": "min",
    "max_x": "max",
}
REGRESSION_STATS_SCHEMA = "n bigint, " + ", ".join(
    f"{name} double" for name in list(REGRESSION_STATS)[1:]
)


def _regression_terms(x: str, y: str) -> dict[str, str]:
    """Return SQL expressions for one row's contribution to each of ``REGRESSION_STATS``."""
    x, y = f"double({x})", f"double({y})"
    return dict(
        zip(
            REGRESSION_STATS,
            ("1L", x, y, f"{x} * {x}", f"{x} * {y}", x, x),
            strict=True,
        )
    )


def compute_regression_stats(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``REGRESSION_STATS`` for each sequence, to carry over to the next batch."""
    return compute_final_totals(
        df.withColumns(to_column_map(_regression_terms(x, y))), REGRESSION_STATS, by
    )


def fit_running_regression(
    df: DataFrame,
    position: str,
    x: str,
    y: str,
    bounds: Span,
    by: Sequence[str] = (),
    prior_stats: DataFrame | None = None,
) -> DataFrame:
    """Add ``prediction``: the least-squares fit through the current row, evaluated at ``x``.

    Falls back to the mean of ``y`` while all ``x`` values are equal. ``n`` counts the fitted
    points, including those summarized in ``prior_stats`` (from ``compute_regression_stats``).
    """
    terms = _regression_terms(x, y)
    if prior_stats is not None:
        df = df.unionByName(prior_stats, allowMissingColumns=True)
        terms = {name: f"coalesce({name}, {term})" for name, term in terms.items()}
    df, is_long = flag_long_sequences(df, bounds, by)
    stats_df = compute_running_totals(
        df, position, REGRESSION_STATS, bounds, by, values=terms, is_long=is_long
    )
    slope = "try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)"
    slope_term = f"IF(min_x < max_x, coalesce({slope} * ({x} - sum_x / n), 0), 0)"
    predictions_df = stats_df.withColumn(
        "prediction", expr(f"sum_y / n + {slope_term}")
    )
    return predictions_df.filter(col(position).isNotNull())
