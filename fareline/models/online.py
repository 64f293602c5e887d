"""Online (expanding-window) regression, refitted at every row in linear time and in parallel.

The fit at each row needs only the cumulative cross-product sums up to that row. The data is
range-partitioned into equal-sized blocks, a prefix sum over the per-block totals gives each block
its initial state, and the blocks are then fitted row by row in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fareline.models import kernels
from fareline.models.moments import Moments
from fareline.operators.running import (
    Span,
    compute_range_boundaries,
    range_id_expr,
    compute_running_totals,
)
from fareline.workspace import compute_aggregates

# Target rows per block. Smaller inputs use one block per core, subject to the minimum block size.
BLOCK_ROWS = 1 << 16
MIN_BLOCK_ROWS = 1 << 14


def init_moments(rows: DataFrame, position: str, terms: Sequence[str]) -> Moments:
    """Create empty moments whose origin is the first row by ``position``.

    A feature that has not varied yet then sums to exactly 0, so it can be detected as constant.
    """
    origin = compute_aggregates(
        rows, {term: f"coalesce(min_by({term}, {position}), 0)" for term in terms}
    )
    return Moments.empty(terms, origin)


def compute_block_ends(rows: DataFrame, position: str, n_rows: int) -> list[int]:
    """Return the inclusive end position of each block except the last. Positions may have gaps."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_rows / BLOCK_ROWS), min(n_cores, n_rows // MIN_BLOCK_ROWS)
    )
    return compute_range_boundaries(rows, position, n_blocks)


def refit_at_every_row(
    rows: DataFrame,
    position: str,
    n_rows: int,
    before: Moments,
    predict_first: bool = False,
) -> DataFrame:
    """Add ``fitted``, each row's prediction from an expanding-window fit, and ``n_fitted``.

    Regresses the last of ``before.terms`` on the others by least squares, starting from the prior
    moments in ``before``. With ``predict_first``, the current row is excluded and ``fitted`` is
    null until the coefficients are unique. The input, of ``n_rows`` rows, is scanned repeatedly.
    """
    block_ends = compute_block_ends(rows, position, n_rows)
    blocks_df = rows.selectExpr("*", f"{range_id_expr(position, block_ends)} AS _block")
    if block_ends:
        block_sums_df = before.triangles(blocks_df, "_block").selectExpr(
            "_block", "posexplode(sums) AS (slot, total)"
        )
        bounds = Span(0, len(block_ends))
        prefix_sums_df = compute_running_totals(
            block_sums_df, "_block", {"total": "sum"}, bounds, ["slot"], False
        )
        prefix_sums_df = prefix_sums_df.filter("total IS NOT NULL")
    else:
        prefix_sums_df = rows.sparkSession.range(0).selectExpr("id AS _block")
    kernel = kernels.make_prefix_fitter(
        position, list(before.terms), before.origin, before.sums, predict_first
    )
    schema = (
        StructType(list(blocks_df.schema))
        .add("n_fitted", "long")
        .add("fitted", "double")
    )
    cogrouped = blocks_df.groupBy("_block").cogroup(prefix_sums_df.groupBy("_block"))
    return cogrouped.applyInArrow(kernel, schema).drop("_block")
