"""Running totals and ranks over sequences of any length.

An ordered window processes a whole sequence in a single task. To avoid that, each sequence is split
into blocks of bounded size. A window runs within each block, and its results are combined with the
totals of the preceding blocks, which are computed recursively.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from fareline.functions.names import to_column_map, to_aliased_columns
from fareline.functions.numbers import array_literal
from fareline.operators.lookup import Lookup
from fareline.workspace import materialize_with_aggregates, compute_aggregates

# A block covers up to 2 ** BLOCK_BITS positions, and so at most that many rows.
BLOCK_BITS = 16

# A multi-block range is split into at least about 2 ** SPLIT_BITS blocks to keep the cores busy.
SPLIT_BITS = 6

# Maximum row count for which a plain ordered window is used.
WINDOW_ROW_LIMIT = 1_000_000

# Maps each column name to its aggregate function.
Aggregates = Mapping[str, Literal["sum", "min", "max"]]

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class Span:
    """Bounds on a column of integer positions, such as row numbers or message offsets."""

    first: int
    last: int

    @staticmethod
    def figures(position: str) -> dict[str, str]:
        """Return the SQL aggregate expressions for ``first`` and ``last``."""
        return {
            "first": f"coalesce(min({position}), 0)",
            "last": f"coalesce(max({position}), 0)",
        }

    @classmethod
    def of(cls, rows: DataFrame, position: str) -> Span:
        """Compute the bounds in one pass over the position column."""
        return cls(**compute_aggregates(rows, cls.figures(position)))

    @property
    def middle(self) -> int:
        """The last position of the first half."""
        return (self.first + self.last) // 2

    @property
    def blocks(self) -> Span:
        """The bounds of the block IDs."""
        origin, bits = self._grid
        return Span(0, ((self.last - origin) >> bits) - ((self.first - origin) >> bits))

    def block_of(self, position: str) -> str:
        """Return a SQL expression for a position's block ID; nulls map to the first block."""
        origin, bits = self._grid
        block_id = f"shiftright({position} - ({origin}), {bits}) - ({(self.first - origin) >> bits})"
        return f"coalesce({block_id}, 0)"

    @property
    def _grid(self) -> tuple[int, int]:
        """The position that blocks are aligned to, and log2 of the block size."""
        range_bits = (self.last - self.first).bit_length()
        if range_bits <= BLOCK_BITS:
            return self.first, BLOCK_BITS
        return 0, min(max(range_bits - SPLIT_BITS, 1), BLOCK_BITS)


def compute_range_boundaries(rows: DataFrame, position: str, count: int) -> list[int]:
    """Split unique positions into ``count`` ranges whose row counts differ by a few percent.

    Returns the inclusive upper bound of every range except the last, computed in one pass with a
    quantile sketch.
    """
    if count < 2:
        return []
    quantiles = array_literal(i / count for i in range(1, count))
    boundaries_expr = f"approx_percentile({position}, {quantiles}, {50 * count})"
    return sorted(
        set(compute_aggregates(rows, {"ends": boundaries_expr})["ends"] or ())
    )


def range_id_expr(position: str, ends: Sequence[int]) -> str:
    """Return a SQL expression that finds a position's range ID by binary search.

    ``ends`` holds the boundaries returned by ``compute_range_boundaries``.
    """
    boundaries = f"from_json('{list(ends)}', 'array<bigint>')"
    strides = ", ".join(str(1 << bit) for bit in range(len(ends).bit_length(), -1, -1))
    step_expr = f"IF(get({boundaries}, passed + stride - 1) < {position}, passed + stride, passed)"
    return f"bigint(aggregate(array({strides}), 0, (passed, stride) -> {step_expr}))"


def materialize_sequence(rows: DataFrame, position: str) -> tuple[DataFrame, Span]:
    """Materialize rows that are expensive to recompute, collecting their position bounds too."""
    materialized_df, bounds = materialize_with_aggregates(rows, Span.figures(position))
    return materialized_df, Span(**bounds)


def compute_final_totals(
    rows: DataFrame, aggregates: Aggregates, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each sequence to its final totals, keeping the input column names."""
    agg_exprs = {name: f"{func}({name})" for name, func in aggregates.items()}
    return rows.groupBy(*by).agg(*to_aliased_columns(agg_exprs))


def flag_long_sequences(
    rows: DataFrame, span: Span, by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the flagged rows and a SQL predicate matching sequences that need multiple blocks.

    When most sequences are short, splitting them all would produce about as many blocks as rows.
    """
    if not by or not span.blocks.last:
        return rows, "true"
    lengths_df = rows.groupBy(*by).agg(F.count("*").alias("_length"))
    long_sequences = Lookup.of(lengths_df.filter(f"_length > {1 << BLOCK_BITS}"), by)
    return long_sequences.attach(rows), "_length IS NOT NULL"


def compute_running_totals(
    rows: DataFrame,
    position: str,
    aggregates: Aggregates,
    span: Span,
    by: Sequence[str] = (),
    inclusive: bool = True,
    values: Mapping[str, str] | None = None,
    is_long: str = "true",
) -> DataFrame:
    """Replace columns with their running sum, minimum or maximum, ordered by ``position``.

    Each group of the non-null ``by`` columns is a separate sequence, in which positions must be
    unique but may have gaps. One row per sequence may have a null position and sorts first, e.g.
    to carry over totals from earlier input. The current row is excluded unless ``inclusive``.

    ``values`` defines columns as SQL expressions, which are evaluated only after the shuffle.
    Sequences that fail the SQL predicate ``is_long`` are known to be short and are not split.
    """
    value_exprs = {name: (values or {}).get(name, name) for name in aggregates}
    block_col = f"_block_of_{position}"
    keys = [*by, block_col]
    blocked_df = rows.selectExpr(
        "*", f"IF({is_long}, {span.block_of(position)}, 0) AS {block_col}"
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {position} NULLS FIRST"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'})"
    )
    total_exprs = {
        name: f"{func}({value_exprs[name]}) {over_clause}"
        for name, func in aggregates.items()
    }
    if span.blocks.last > 0:
        block_totals_df = compute_final_totals(
            blocked_df.filter(is_long).withColumns(to_column_map(value_exprs)),
            aggregates,
            keys,
        )
        prefix_df = compute_running_totals(
            block_totals_df, block_col, aggregates, span.blocks, by, inclusive=False
        )
        prefix_df = prefix_df.withColumnsRenamed(
            {name: f"_earlier_{name}" for name in aggregates}
        )
        blocked_df = blocked_df.join(prefix_df, keys, "left")
        total_exprs = {
            name: _MERGE_TEMPLATES[func].format(f"_earlier_{name}", total_exprs[name])
            for name, func in aggregates.items()
        }
    select_exprs = {name: name for name in rows.columns} | total_exprs
    return blocked_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in select_exprs.items())
    )


def compute_sorted_running_sums(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    by: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Replace columns with their running sums per ``by`` group; ``order_by`` must have no ties.

    ``row_count`` is the measured size of ``rows``. Above ``WINDOW_ROW_LIMIT``, a distributed sort
    assigns integer positions, which are materialized so that task retries cannot change them.
    """
    if row_count <= WINDOW_ROW_LIMIT:
        window = (
            Window.partitionBy(*by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns({name: F.sum(name).over(window) for name in columns})
    sorted_df = rows.orderBy(*by, *order_by).withColumn(
        "_position", monotonically_increasing_id()
    )
    indexed_df, bounds = materialize_sequence(sorted_df, "_position")
    aggregates = dict.fromkeys(columns, "sum")
    return compute_running_totals(indexed_df, "_position", aggregates, bounds, by).drop(
        "_position"
    )


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    by: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Rank the rows of each ``by`` group from 1; ``order_by`` must have no ties."""
    return compute_sorted_running_sums(
        rows.withColumn(name, lit(1)), order_by, [name], by, row_count
    )


def number_rows(
    rows: DataFrame, position: str, name: str, span: Span, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each sequence consecutively from 1, ordered by ``position``."""
    return compute_running_totals(
        rows, position, {name: "sum"}, span, by, values={name: "1"}
    )


def with_rolling_mean(
    rows: DataFrame, number: str, value: str, name: str, length: int
) -> DataFrame:
    """Add the mean of ``value`` over the current row and the ``length - 1`` preceding rows.

    ``number`` must hold consecutive row numbers. The trailing rows of each block are replicated
    into the next one, so no window crosses a block boundary.
    """
    block_size = max(1 << BLOCK_BITS, length)
    source_block = f"{number} div {block_size}"
    last_block = f"({number} + {length - 1}) div {block_size}"
    over_clause = (
        f"OVER (PARTITION BY _block ORDER BY {number} ROWS {length - 1} PRECEDING)"
    )
    return (
        rows.selectExpr(
            "*", f"explode(sequence({source_block}, {last_block})) AS _block"
        )
        .withColumns(to_column_map({name: f"avg({value}) {over_clause}"}))
        .filter(f"_block = {source_block}")
        .drop("_block")
    )
