"""Equal-width histograms that include empty bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fareline.functions.names import to_column_map
from fareline.operators.lookup import Lookup

BINS = 15


def count_by_bin(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    num_bins: int = BINS,
    weight: str = "1L",
) -> DataFrame:
    """Count rows per bin, taking each group's range from its ``least`` and ``greatest`` columns.

    Bins include their lower edge, and the last bin also includes its upper edge. If a group's
    values are all equal, its range is padded by 0.5 on each side. Rows are weighted by ``weight``.
    """
    margin = "IF(least = greatest, 0.5D, 0D)"
    bounded_df = df.withColumns(
        to_column_map({"low": f"least - {margin}", "high": f"greatest + {margin}"})
    )
    bin_expr = f"floor(try_divide({num_bins} * ({value_col} - low), high - low))"
    binned_df = bounded_df.selectExpr(
        "*", f"least({bin_expr}, {num_bins - 1}) AS bin_no"
    )
    count_exprs = ", ".join(
        f"sum(IF(bin_no = {bin_index}, {weight}, 0))" for bin_index in range(num_bins)
    )
    counts_df = binned_df.groupBy(*group_cols, "low", "high").agg(
        expr(f"array({count_exprs}) AS counts")
    )

    def edge_expr(bin_index: str) -> str:
        return f"IF({bin_index} = {num_bins}, high, low + (high - low) * ({bin_index}) / {num_bins})"

    return counts_df.selectExpr("*", "posexplode(counts) AS (bin_no, n)").selectExpr(
        *group_cols,
        "bin_no",
        f"{edge_expr('bin_no')} AS lower_edge",
        f"{edge_expr('bin_no + 1')} AS upper_edge",
        "n",
    )


def compute_histograms(
    df: DataFrame, value_col: str, group_cols: Sequence[str], num_bins: int = BINS
) -> DataFrame:
    """Compute each group's histogram over its own range, dropping rows with a null value or key."""
    non_null_df = df.select(*group_cols, value_col).dropna()
    ranges_df = non_null_df.groupBy(*group_cols).agg(
        F.min(value_col).alias("least"), F.max(value_col).alias("greatest")
    )
    return count_by_bin(
        Lookup.of(ranges_df, group_cols).attach(non_null_df),
        value_col,
        group_cols,
        num_bins,
    )
