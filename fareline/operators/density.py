"""Gaussian kernel density estimation (KDE) per group, either exact or binned."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from fareline.functions.names import to_aliased_columns
from fareline.operators.lookup import Lookup
from fareline.session import get_shuffle_partitions

GRID_POINTS = 200

# The grid extends this many bandwidths beyond the minimum and maximum values.
GRID_MARGIN_BANDWIDTHS = 3

# Densities below this are reported as 0.
DENSITY_EPSILON = 1e-100

# At this distance, in bandwidths, the Gaussian kernel underflows to 0 in double precision.
EXACT_KERNEL_RADIUS = 39

# The peak density is at least one value's kernel at the grid margin, so for up to 1e13 values it is
# dominated by those within 9 bandwidths. In that range, the kernel's binning error is below 0.3%.
BINNED_KERNEL_RADIUS = 10
BINS_PER_BANDWIDTH = 64


def scott_bandwidth_expr(value_col: str) -> str:
    """Return a SQL aggregate for Scott's bandwidth, null with fewer than two distinct values."""
    bandwidth = f"stddev_samp({value_col}) * pow(count({value_col}), -0.2D)"
    return f"IF(min({value_col}) < max({value_col}), {bandwidth}, NULL)"


def compute_density_curves(
    df: DataFrame, value_col: str, group_cols: Sequence[str], exact: bool = True
) -> DataFrame:
    """Return ``point_no``, ``x`` and ``density`` at 200 grid points per group.

    Groups with fewer than two distinct values are omitted. Equal values are pre-aggregated, and
    each contributes to the grid points within the kernel radius. If ``exact`` is false, values are
    aggregated into narrow bins instead: the cost then barely grows with the row count, and the
    error stays below 1% of the peak density.
    """
    values_df = df.selectExpr(*group_cols, f"double({value_col}) AS value").dropna()
    grid_lookup = Lookup.of(_build_grids(values_df, group_cols), group_cols)
    joined_df = grid_lookup.attach(values_df).filter("h IS NOT NULL")
    bin_expr = (
        "value" if exact else f"floor((value - start) / h * {BINS_PER_BANDWIDTH})"
    )
    weighted_df = joined_df.groupBy(
        "curve", "h", "start", "step", expr(f"{bin_expr} AS bin")
    ).agg(
        expr("any_value(value) AS value" if exact else "avg(value) AS value"),
        count("*").alias("weight"),
    )
    kernel_sums_df = _sum_kernels(
        weighted_df, EXACT_KERNEL_RADIUS if exact else BINNED_KERNEL_RADIUS
    )
    points_df = grid_lookup.table.selectExpr(
        "*", f"explode(sequence(0, {GRID_POINTS - 1})) AS point_no"
    )
    density = f"total / (n * h * {math.sqrt(2 * math.pi)}D)"
    return points_df.join(kernel_sums_df, ["curve", "point_no"], "left").selectExpr(
        *group_cols,
        "point_no",
        "start + point_no * step AS x",
        f"IF({density} >= {DENSITY_EPSILON}D, {density}, 0D) AS density",
    )


def _build_grids(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    aggregates = {
        "n": "count(*)",
        "h": scott_bandwidth_expr("value"),
        "low": "min(value)",
        "high": "max(value)",
    }
    return (
        values_df.groupBy(*group_cols)
        .agg(*to_aliased_columns(aggregates))
        .filter("h > 0")
        .selectExpr(
            *group_cols,
            "monotonically_increasing_id() AS curve",
            "n",
            "h",
            f"low - {GRID_MARGIN_BANDWIDTHS} * h AS start",
            f"(high - low + {2 * GRID_MARGIN_BANDWIDTHS} * h) / {GRID_POINTS - 1} AS step",
        )
    )


def _sum_kernels(weighted_df: DataFrame, radius: int) -> DataFrame:
    first_point = f"int(greatest(floor((value - {radius} * h - start) / step), 0))"
    last_point = (
        f"int(least(ceil((value + {radius} * h - start) / step), {GRID_POINTS - 1}))"
    )
    distance = "((start + point_no * step - value) / h)"
    # This stage is CPU-heavy for its input size, so partitions must not be coalesced by size.
    return (
        weighted_df.repartition(
            get_shuffle_partitions(weighted_df.sparkSession), "curve", "bin"
        )
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .groupBy("curve", "point_no")
        .agg(expr(f"sum(weight * exp(-0.5D * {distance} * {distance})) AS total"))
    )
