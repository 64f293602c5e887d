"""Size- and skew-aware joins against lookup tables with unique keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fareline.session import get_shuffle_partitions
from fareline.workspace import materialize_with_aggregates

# Tables up to this estimated size are broadcast; larger ones are shuffled.
BROADCAST_BYTE_LIMIT = 96 * 1024 * 1024

# Maximum build-side size per task in a shuffle hash join.
TASK_BYTE_LIMIT = 64 * 1024 * 1024

# Per-row overhead in a broadcast hash table, excluding the fields.
ROW_OVERHEAD_BYTES = 48

# In a shuffle join, keys with at least this fraction of the rows are salted across tasks.
HOT_KEY_SHARE = 1e-4


def row_bytes_expr(table: DataFrame) -> str:
    """Return a SQL expression that estimates a row's in-memory size when broadcast."""
    variable_size_exprs = [
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in table.dtypes
        if dtype == "string" or dtype.startswith("array")
    ]
    return " + ".join(
        [f"{ROW_OVERHEAD_BYTES + 8 * len(table.columns)}L", *variable_size_exprs]
    )


def salted_join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], table_bytes: int
) -> DataFrame:
    """Left-join rows to a large table with unique keys, salting hot keys to mitigate skew.

    One approximate pass over the join keys finds the hot keys, including null and unmatched ones.
    Their rows are salted by input partition ID, which is stable across task retries, and only their
    lookup rows are replicated for every salt. Uses a shuffle hash join, falling back to sort-merge
    if the estimated table size per task is too large for a hash table.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    min_support = max(HOT_KEY_SHARE, 0.25 / num_salts)
    hot_hashes = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], min_support).first()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    salted_df = rows.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    strategy = "shuffle_hash" if table_bytes <= num_salts * TASK_BYTE_LIMIT else "merge"
    return salted_df.join(
        replicated_df.hint(strategy), [*join_keys, "_salt"], "left"
    ).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A materialized table with unique join keys and its estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, join_keys: Sequence[str]) -> Lookup:
        """Materialize the table and estimate its size."""
        materialized_df, stats = materialize_with_aggregates(
            table, {"size": f"sum({row_bytes_expr(table)})"}
        )
        return cls(materialized_df, tuple(join_keys), stats["size"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTE_LIMIT

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join ``rows`` to the table; the lookup columns are null for unmatched keys."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(self.keys), "left")
        return salted_join(rows, self.table, self.keys, self.size_bytes)

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with a matching key (semi join); ``df`` must have unique keys."""
        return self._filter(df, "left_semi")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that ``matched`` excludes (anti join)."""
        return self._filter(df, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        keys_df = self.table.select(*self.keys)
        return df.join(
            broadcast(keys_df) if self.is_small else keys_df, list(self.keys), how
        )
