"""Data drift detection: distribution distances, unseen categories and encoding changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fareline.functions.names import to_aliased_columns, string_array_literal
from fareline.functions.numbers import is_finite
from fareline.operators.dictionary import assign_frequency_codes, aggregate_by_category
from fareline.operators.lookup import Lookup
from fareline.operators.running import compute_sorted_running_sums
from fareline.workspace import (
    run_concurrently,
    materialize,
    materialize_with_aggregates,
    create_local_df,
)


def _union_with_live_flag(
    reference_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return reference_df.selectExpr(*columns, "false AS is_live").union(
        live_df.selectExpr(*columns, "true AS is_live")
    )


def compute_distribution_distances(
    train_df: DataFrame,
    live_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute the distance, from 0 to 1, between each column's training and live distributions.

    Uses total variation distance for categorical columns and Kolmogorov-Smirnov distance for
    numeric ones. Both are exact and come from a single pass that counts values in each dataset.
    """
    columns = [*categorical_cols, *numeric_cols]
    counts_df, totals = materialize_with_aggregates(
        _count_values(train_df, live_df, categorical_cols, numeric_cols),
        {
            "rows": "count(*)",
            "train": _totals("train", len(columns)),
            "live": _totals("live", len(columns)),
        },
    )

    def proportion_expr(count_col: str) -> str:
        return f"try_divide({count_col}, array({', '.join(map(str, totals[count_col]))})[column_no])"

    abs_diff = f"abs({proportion_expr('train')} - {proportion_expr('live')})"
    is_numeric = col("column_no") >= len(categorical_cols)
    grouped_counts = counts_df.filter(~is_numeric).groupBy("column_no")
    grouped_cumulative_counts = compute_sorted_running_sums(
        counts_df.filter(is_numeric),
        ["number"],
        ["train", "live"],
        ["column_no"],
        totals["rows"],
    ).groupBy("column_no")
    total_variation_df = grouped_counts.agg(
        expr(f"IF(sum({abs_diff}) > 2, 1, sum({abs_diff}) / 2) AS distance")
    )
    distances_df = total_variation_df.union(
        grouped_cumulative_counts.agg(expr(f"max({abs_diff}) AS distance"))
    )
    sample_sizes_df = create_local_df(
        train_df.sparkSession,
        list(
            zip(
                range(len(columns)),
                columns,
                totals["train"],
                totals["live"],
                strict=True,
            )
        ),
        "column_no int, column_name string, n_train bigint, n_live bigint",
    )
    return sample_sizes_df.join(distances_df, "column_no", "left").drop("column_no")


def _count_values(
    train_df: DataFrame,
    live_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Count each categorical value (``text``) and finite numeric value (``number``) per dataset.

    The unused grouping key is set to '' or 0, since Spark aggregates null keys much more slowly.
    """
    text_exprs = ", ".join(
        [
            *categorical_cols,
            *(f"IF({is_finite(name)}, '', NULL)" for name in numeric_cols),
        ]
    )
    when_clauses = "".join(
        f" WHEN {index} THEN double({name})"
        for index, name in enumerate(numeric_cols, len(categorical_cols))
    )
    number_expr = f"CASE column_no{when_clauses} ELSE 0D END" if numeric_cols else "0D"
    return (
        _union_with_live_flag(train_df, live_df, [*categorical_cols, *numeric_cols])
        .selectExpr(
            "is_live",
            *numeric_cols,
            f"posexplode(array({text_exprs})) AS (column_no, text)",
        )
        .filter("text IS NOT NULL")
        .groupBy("column_no", "text", expr(f"{number_expr} AS number"))
        .agg(expr("count_if(NOT is_live) AS train"), expr("count_if(is_live) AS live"))
    )


def _totals(count_col: str, num_columns: int) -> str:
    sums = (
        f"coalesce(sum(IF(column_no = {index}, {count_col}, 0)), 0)"
        for index in range(num_columns)
    )
    return f"array({', '.join(sums)})"


def compute_unseen_rates(
    reference_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count non-null, null and unseen live values per column, and compute the unseen rate.

    A value is unseen if it does not occur in that column of ``reference_df``.
    """
    unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (column_no, category)"
    counts_df = (
        _union_with_live_flag(reference_df, live_df, columns)
        .selectExpr("is_live", unpivot_expr)
        .groupBy("column_no", "category")
        .agg(expr("count_if(is_live) AS n"), expr("bool_and(is_live) AS only_live"))
    )
    zero_counts_df = reference_df.sparkSession.range(
        len(columns), numPartitions=1
    ).selectExpr(
        "int(id) AS column_no",
        "string(NULL) AS category",
        "0L AS n",
        "false AS only_live",
    )
    is_unseen = "only_live AND category IS NOT NULL"
    aggregates = {
        "n_values": "sum(nvl2(category, n, 0))",
        "n_missing": "sum(nvl2(category, 0, n))",
        "n_unseen": f"sum(IF({is_unseen}, n, 0))",
        "n_distinct_unseen": f"count_if({is_unseen})",
    }
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_no")
        .agg(*to_aliased_columns(aggregates))
        .selectExpr(
            f"{string_array_literal(columns)}[column_no] AS column_name",
            *aggregates,
            "try_divide(n_unseen, n_values) AS unseen_share",
        )
    )


def find_code_changes(
    existing_df: DataFrame, added_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values that would get a new or different frequency code if rows were added."""
    aggregates = {"old_n": "count_if(NOT is_live)", "new_n": "count(*)"}
    counts_df, stats = materialize_with_aggregates(
        aggregate_by_category(
            _union_with_live_flag(existing_df, added_df, columns), columns, aggregates
        ),
        {"n": "count(*)"},
    )
    # Values absent from the existing data rank last by old count, so they shift no other code.
    encoded_df = assign_frequency_codes(counts_df, "old_n", "old_code", stats["n"])
    encoded_df = assign_frequency_codes(encoded_df, "new_n", "new_code", stats["n"])
    comparison_df = encoded_df.withColumn(
        "old_code", expr("IF(old_n > 0, old_code, NULL)")
    )
    return comparison_df.filter("old_code IS DISTINCT FROM new_code")


def find_code_conflicts(
    encoded_df: DataFrame, code_cols: Mapping[str, str]
) -> DataFrame:
    """Return the (category, code) pairs that violate a one-to-one mapping.

    ``code_cols`` maps each categorical column to its code column.
    """
    stack_args = ", ".join(
        f"'{column}', {column}, {code_col}" for column, code_col in code_cols.items()
    )
    pairs_df = materialize(
        encoded_df.selectExpr(
            "msg_offset",
            f"stack({len(code_cols)}, {stack_args}) AS (column_name, category, code)",
        )
        .filter("category IS NOT NULL AND code IS NOT NULL")
        .groupBy("column_name", "category", "code")
        .agg(count("*").alias("n"), F.min("msg_offset").alias("first_offset"))
    )

    def find_duplicate_keys(key_col: str, count_col: str) -> Lookup:
        counts_df = pairs_df.groupBy("column_name", key_col).agg(
            count("*").alias(count_col)
        )
        return Lookup.of(counts_df.filter(f"{count_col} > 1"), ["column_name", key_col])

    category_conflicts, code_conflicts = run_concurrently(
        encoded_df.sparkSession,
        lambda: find_duplicate_keys("category", "n_codes"),
        lambda: find_duplicate_keys("code", "n_categories"),
    )
    return (
        code_conflicts.attach(category_conflicts.attach(pairs_df))
        .filter("n_codes IS NOT NULL OR n_categories IS NOT NULL")
        .selectExpr(
            *pairs_df.columns,
            "coalesce(n_codes, 1) AS n_codes",
            "coalesce(n_categories, 1) AS n_categories",
        )
    )
