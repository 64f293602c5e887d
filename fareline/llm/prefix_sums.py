"""Prefix sums inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull


def with_preceding_sum(
    rows: DataFrame,
    group: str,
    block: Column,
    order: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``preceding``: the sum of ``value`` over the earlier rows of the non-null ``group``.

    Rows are ordered by ``block`` and then by ``order``. No task sees a whole group: one window runs
    inside each block, and one over a group's block totals. With about the square root of a group's
    rows in a block, both stay small. The rows themselves are shuffled and sorted once.
    """
    # Were these two keys, rows that a join has dealt out by group would stay in one task per group.
    blocked = rows.withColumn(
        "block", struct(col(group).alias("group"), block.alias("number"))
    )
    before = Window.unboundedPreceding, -1
    across = (
        Window.partitionBy("block.group").orderBy("block.number").rowsBetween(*before)
    )
    inside = Window.partitionBy("block").orderBy(*order).rowsBetween(*before)
    offsets = (
        blocked.groupBy("block")
        .agg(F.sum(value).alias("total"))
        .select("block", zeroifnull(F.sum("total").over(across)).alias("block_offset"))
    )
    return (
        blocked.withColumn("preceding", zeroifnull(F.sum(value).over(inside)))
        .join(offsets, "block")
        .withColumn("preceding", col("preceding") + col("block_offset"))
        .drop("block", "block_offset")
    )
