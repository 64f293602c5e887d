"""Additive models with one effect per factor level, for factors of any cardinality.

One pass aggregates the input into normal equations: a sparse table with the cross product of every
pair of co-occurring terms. These are solved by conjugate gradients with a block Jacobi
preconditioner, whose bounded-size blocks are solved in parallel. The equations and effects both
stay distributed, and the input is not rescanned. Fewer blocks mean fewer iterations; a single block
needs only one. If a single factor, such as the flight, makes the system too large for one block,
its levels are eliminated first.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, zeroifnull
from pyspark.sql.types import StructType

from fareline.functions.numbers import literal
from fareline.models import kernels
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.features import FeatureEncoder
from fareline.operators.lookup import ROW_OVERHEAD_BYTES, Lookup, salted_join
from fareline.operators.running import compute_range_boundaries, range_id_expr
from fareline.schema import INDEXED_COLUMNS, NUMERIC_FEATURES
from fareline.workspace import (
    materialize,
    materialize_with_aggregates,
    compute_aggregates,
    materialize_as_parquet,
)

# The solver stops once the last CONVERGENCE_STEPS iterations together have changed the fitted
# values by less than TOLERANCE times the target's standard deviation.
CONVERGENCE_STEPS = 5
TOLERANCE = 1e-3

# Approximate number of normal-equation entries for the terms in one block.
BLOCK_ENTRIES = 4_000_000

_EFFECT_BYTES = ROW_OVERHEAD_BYTES + 16


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model: SQL for the intercept and slopes, and effect tables keyed by factor SQL."""

    trend: str
    factors: Mapping[str, Lookup]

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column ``name``. Unseen factor levels contribute 0."""
        rows = rows.withColumn(name, expr(self.trend))
        for factor_expr, effects in self.factors.items():
            joined_df = effects.attach(
                rows.withColumn("_level", expr(f"bigint({factor_expr})"))
            )
            updated_df = joined_df.withColumn(name, col(name) + zeroifnull("_effect"))
            rows = updated_df.drop("_level", "_effect")
        return rows


def fit_effects(
    rows: DataFrame,
    target: str,
    slopes: Sequence[str],
    factors: Sequence[str],
    shrinkage: float = 0.0,
) -> EffectsModel:
    """Fit an intercept, slopes, and an effect for each level of each factor, by least squares.

    ``target``, ``slopes`` and ``factors`` are SQL expressions. Factors yield zero-based codes of
    any cardinality. ``shrinkage`` is a ridge penalty on the effects, in pseudo-observations at 0.
    """
    numeric_exprs = [target, *slopes]
    means = compute_aggregates(
        rows,
        {f"mean{i}": f"coalesce(avg({sql}), 0)" for i, sql in enumerate(numeric_exprs)},
    )
    centred = [
        f"(({sql}) - {literal(mean)})"
        for sql, mean in zip(numeric_exprs, means.values())
    ]

    # Term IDs: the target is -1, slopes count down from -2, and factor levels interleave from 0.
    terms = [(f"{-1 - i}L", sql) for i, sql in enumerate(centred)]
    terms += [
        (f"bigint({sql}) * {len(factors)} + {i}", "1D") for i, sql in enumerate(factors)
    ]
    term_structs = ", ".join(
        f"struct({term} AS term, {value} AS amount)" for term, value in terms
    )
    products_df = materialize_as_parquet(
        _compute_cross_products(rows, f"array({term_structs})", shrinkage), "equations"
    )
    weights_df = _solve_weights(products_df, len(factors))

    slope_aggs = {
        f"slope{i}": f"max(IF(term = {-2 - i}, weight, NULL))"
        for i in range(len(slopes))
    }
    factor_conditions = [
        _is_level("term", i, len(factors)) for i in range(len(factors))
    ]
    stats = compute_aggregates(
        weights_df,
        slope_aggs | {cond: f"count_if({cond})" for cond in factor_conditions},
    )
    trend = [
        f"{literal(stats[name] or 0)} * {sql}"
        for name, sql in zip(slope_aggs, centred[1:])
    ]
    effect_exprs = f"term div {len(factors)} AS _level", "weight AS _effect"
    return EffectsModel(
        " + ".join([literal(means["mean0"]), *trend]),
        {
            sql: Lookup(
                weights_df.filter(cond).selectExpr(*effect_exprs),
                ("_level",),
                stats[cond] * _EFFECT_BYTES,
            )
            for sql, cond in zip(factors, factor_conditions)
        },
    )


def _is_level(term_col: str, factor_idx: int, n_factors: int) -> str:
    return f"({term_col} >= 0 AND {term_col} % {n_factors} = {factor_idx})"


def _compute_cross_products(
    rows: DataFrame, terms: str, shrinkage: float = 0.0
) -> DataFrame:
    """Return the sparse Gram matrix as (``term``, ``other``, ``total``), with both triangles.

    ``terms`` is a SQL expression for a row's array of (term, amount) structs.
    """
    return (
        rows.selectExpr(f"{terms} AS terms")
        .selectExpr("terms", "inline(terms) AS (first, first_amount)")
        .selectExpr("first", "first_amount", "inline(terms) AS (second, second_amount)")
        .filter("first <= second")
        .groupBy("first", "second")
        .agg(expr("sum(first_amount * second_amount) AS total"))
        .selectExpr("*", "explode(array_distinct(array(first, second))) AS term")
        .selectExpr(
            "term",
            "first + second - term AS other",
            f"total + IF(first = second AND term >= 0, {literal(shrinkage)}, 0) AS total",
        )
    )


def _solve_weights(products_df: DataFrame, n_factors: int) -> DataFrame:
    """Solve for the term weights, eliminating the largest factor first if that leaves one block."""
    factor_conditions = [_is_level("term", i, n_factors) for i in range(n_factors)]
    counts_sql = ", ".join(
        f"count_if(term = other AND {cond})" for cond in factor_conditions
    )
    agg_exprs = {"entries": "count(*)", "terms": "count_if(term = other)"}
    n_entries, n_terms, level_counts = compute_aggregates(
        products_df, agg_exprs | {"levels": f"array({counts_sql})"}
    ).values()
    if (n_terms - max(level_counts, default=0)) ** 2 <= BLOCK_ENTRIES < n_entries:
        return _solve_by_elimination(
            products_df, level_counts.index(max(level_counts)), n_factors
        )
    return _solve_conjugate_gradient(products_df)


def _solve_by_elimination(
    products_df: DataFrame, factor_idx: int, n_factors: int
) -> DataFrame:
    """Eliminate one factor, solve for the few remaining terms, then back-substitute its levels.

    A factor's levels are mutually exclusive, so each level's weight depends only on the weights of
    the remaining terms. Substituting it into their equations gives the Schur complement.
    """
    term_in_factor, other_in_factor = (
        _is_level(name, factor_idx, n_factors) for name in ("term", "other")
    )
    ridge = f"IF(term = other, {literal(1 + kernels.RIDGE)}, 1)"
    equations_df = products_df.withColumn("total", expr(f"total * {ridge}"))
    levels_df = equations_df.filter(term_in_factor)
    diagonal_expr = "sum(IF(term = other, total, 0))"
    off_diagonal_df = levels_df.groupBy("term").agg(
        expr(f"sqrt({diagonal_expr}) AS root"),
        expr(
            "collect_list(struct(other, total)) FILTER (WHERE term != other) AS links"
        ),
    )
    scaled_expr = "transform(links, link -> struct(link.other AS term, link.total / root AS amount))"
    schur_df = (
        equations_df.filter(f"NOT {term_in_factor} AND NOT {other_in_factor}")
        .unionByName(
            _compute_cross_products(off_diagonal_df, scaled_expr).withColumn(
                "total", -col("total")
            )
        )
        .groupBy("term", "other")
        .agg(F.sum("total").alias("total"))
    )
    other_weights_df = _solve_conjugate_gradient(
        materialize_as_parquet(schur_df, "equations")
    )
    residual_expr = "sum(total * IF(other = -1, 1, -coalesce(weight, 0)))"
    level_weights_df = (
        levels_df.join(
            broadcast(other_weights_df.toDF("other", "weight")), "other", "left"
        )
        .groupBy("term")
        .agg(expr(f"{residual_expr} / {diagonal_expr} AS weight"))
    )
    return materialize(other_weights_df.unionByName(level_weights_df))


def _solve_conjugate_gradient(products_df: DataFrame) -> DataFrame:
    """Solve for the ``weight`` of each ``term`` using preconditioned conjugate gradients.

    Each iteration multiplies the matrix by the search direction and materializes one row per term.
    The squared error is finite and decreases on every iteration, so no iteration limit is needed.
    """
    equations_df = products_df.filter("term != -1 AND other != -1")
    total_ss_expr = "sum(IF(term = -1 AND other = -1, total, 0))"
    stats = compute_aggregates(
        products_df,
        {"entries": "count(*)", "variation": f"coalesce({total_ss_expr}, 0)"},
    )
    block_ends = compute_range_boundaries(
        equations_df, "term", math.ceil(stats["entries"] / BLOCK_ENTRIES)
    )
    rhs_df = products_df.filter("term != -1 AND other = -1").selectExpr(
        "term", "total AS residual"
    )
    state, initial_stats = materialize_with_aggregates(
        _solve_blocks(rhs_df, equations_df, block_ends, "residual", "guess"),
        {"terms": "count(*)", "promise": "coalesce(sum(residual * guess), 0)"},
    )
    state = state.selectExpr("*", "0D AS weight", "guess AS direction")
    rho = initial_stats.get("promise", 0)
    total_ss = stats["variation"]
    sse_reductions = deque([total_ss], CONVERGENCE_STEPS)
    while (
        rho > kernels.NOISE_FLOOR * total_ss
        and sum(sse_reductions) > TOLERANCE**2 * total_ss
    ):
        matvec_df = _with_matvec_product(state, equations_df, initial_stats["terms"])
        state, dot_products = materialize_with_aggregates(
            _solve_blocks(matvec_df, equations_df, block_ends, "image", "response"),
            {
                "promise": "sum(residual * guess)",
                "curvature": "sum(image * direction)",
                "overlap": "sum(image * guess)",
                "response": "sum(image * response)",
            },
        )
        alpha = dot_products["promise"] / dot_products["curvature"]
        sse_reductions.append(alpha * dot_products["promise"])
        rho = (
            dot_products["promise"]
            - 2 * alpha * dot_products["overlap"]
            + alpha**2 * dot_products["response"]
        )
        preconditioned_expr = f"guess - {literal(alpha)} * response"
        state = state.selectExpr(
            "term",
            f"residual - {literal(alpha)} * image AS residual",
            f"{preconditioned_expr} AS guess",
            f"weight + {literal(alpha)} * direction AS weight",
            f"{preconditioned_expr} + {literal(rho / dot_products['promise'])} * direction AS direction",
        )
    return state.select("term", "weight")


def _solve_blocks(
    vector_df: DataFrame,
    equations_df: DataFrame,
    ends: Sequence[int],
    rhs_col: str,
    name: str,
) -> DataFrame:
    """Solve each diagonal block against ``rhs_col`` and add the solution as column ``name``."""
    block_expr = range_id_expr("term", ends)
    block_diagonal_df = equations_df.filter(
        f"{block_expr} = {range_id_expr('other', ends)}"
    )
    vectors, matrices = (
        df.selectExpr("*", f"{block_expr} AS block").groupBy("block")
        for df in (vector_df, block_diagonal_df)
    )
    schema = StructType(list(vector_df.schema)).add(name, "double")
    return vectors.cogroup(matrices).applyInArrow(
        kernels.make_block_solver(rhs_col, name), schema
    )


def _with_matvec_product(
    state: DataFrame, equations_df: DataFrame, n_terms: int
) -> DataFrame:
    """Add the product of the system matrix and the search direction as column ``image``.

    The direction changes every iteration, so a broadcast would go through the driver each time.
    """
    direction_df = state.selectExpr("term AS other", "direction")
    joined_df = salted_join(
        equations_df, direction_df, ["other"], n_terms * _EFFECT_BYTES
    )
    union_df = state.unionByName(
        joined_df.selectExpr("term", "total * direction AS image"), True
    )
    return union_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in union_df.columns[1:])
    )


def fit_category_effects(fares: DataFrame) -> DataFrame:
    """Fit an additive least-squares model and return the valid fares with their predicted price.

    The model has slopes for duration and days left, and an effect for every level of every
    categorical column, including null.
    """
    valid_df = filter_valid_fares(fares)
    encoded_df = FeatureEncoder.fit(valid_df).transform(valid_df)
    model = fit_effects(
        encoded_df, "price", NUMERIC_FEATURES, list(INDEXED_COLUMNS.values())
    )
    return model.predict(encoded_df, "prediction")
