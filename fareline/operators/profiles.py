"""Lightweight data profiling: value counts, approximate cardinalities and quantiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, struct

from fareline.functions.names import to_aliased_columns

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count ``n`` for each non-null value."""
    return df.filter(col(column).isNotNull()).groupBy(column).agg(count("*").alias("n"))


def compute_summaries(
    df: DataFrame, summaries: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per set of SQL aggregates in a single pass; all sets must share aliases."""
    structs = [struct(*to_aliased_columns(aggregates)) for aggregates in summaries]
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact non-null and null counts and a HyperLogLog distinct count for each column."""

    def build_aggregates(name: str) -> dict[str, str]:
        # Hash the values first, since the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {SKETCH_BITS})"
        return {
            "column_name": f"'{name}'",
            "n_values": f"count({name})",
            "n_null": f"count_if({name} IS NULL)",
            "n_distinct": f"hll_sketch_estimate({sketch})",
        }

    return compute_summaries(df, map(build_aggregates, columns))


def quantile_aggregates(
    value_expr: str, quantiles: Mapping[str, float]
) -> dict[str, str]:
    """Return named approximate quantile aggregates that share one mergeable sketch per group."""
    probabilities = ", ".join(map(str, quantiles.values()))
    sketch = (
        f"percentile_approx({value_expr}, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}
