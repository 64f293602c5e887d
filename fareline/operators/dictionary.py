"""Dictionary encoding of categorical columns, ordered by frequency or by first occurrence.

A dictionary is a distributed table of ``column_name``, ``category`` and ``code``, so there is no
limit on column cardinality. All columns are counted in a single pass.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fareline.functions.names import (
    to_column_map,
    to_aliased_columns,
    quoted,
    string_array_literal,
    string_literal,
)
from fareline.operators import lookup
from fareline.operators.running import rank_rows
from fareline.workspace import materialize, materialize_with_aggregates

ENTRY_KEY = ("column_name", "category")

# A broadcast entry stores its key twice: in the hash table's index and in its row.
_ENTRY_BYTES = f"{lookup.ROW_OVERHEAD_BYTES}L + 2L * octet_length(category)"


class Size(NamedTuple):
    """Entry count and estimated size in bytes of one column's dictionary."""

    values: int
    bytes: int


# Spark scans a map literal linearly. Up to this size that is faster than a join, since the most
# frequent values have the lowest codes.
CONSTANT_LIMIT = Size(values=256, bytes=64 * 1024)


@dataclass(frozen=True)
class DistinctValues:
    """Materialized distinct values and per-column sizes, before codes are assigned."""

    table: DataFrame
    sizes: Mapping[str, Size]

    @classmethod
    def of(
        cls, rows: DataFrame, columns: Sequence[str], aggregates: Mapping[str, str]
    ) -> DistinctValues:
        """Compute the distinct values and their named SQL aggregates in a single pass."""
        values_df, sizes = materialize_with_aggregates(
            aggregate_by_category(rows, columns, aggregates), _size_aggregates(columns)
        )
        return cls(values_df, {column: Size(*sizes[column]) for column in columns})

    @property
    def count(self) -> int:
        """The total number of distinct values, summed over all columns."""
        return sum(size.values for size in self.sizes.values())

    def as_lookup(self) -> lookup.Lookup:
        """Return the values as a lookup table keyed on ``ENTRY_KEY``."""
        return lookup.Lookup(
            self.table, ENTRY_KEY, sum(size.bytes for size in self.sizes.values())
        )


@dataclass(frozen=True)
class CategoryDictionary:
    """Materialized category-to-code mappings and per-column sizes."""

    entries: DataFrame
    sizes: Mapping[str, Size]

    def encode(
        self, rows: DataFrame, output_cols: Mapping[str, str], as_feature: bool = False
    ) -> DataFrame:
        """Encode each input column into its mapped output column, preserving all rows.

        Null and unseen values get a null code. With ``as_feature`` they get the column's maximum
        code plus one instead, and codes are cast to double.

        Depending on its size, a column's dictionary is applied as a map literal, a broadcast join
        or a salted join. Only the salted join shuffles the input.
        """
        codes = {column: f"_code_{column}" for column in output_cols}
        map_lookups = {
            codes[
                column
            ]: f"try_element_at({self._constants[column]}, string({column}))"
            for column in output_cols
            if column in self._constants
        }
        # Apply map literals first, so that a shuffle can carry codes instead of strings. Then join
        # the largest dictionaries first, so their hot key detection does not recompute other joins.
        encoded_df = (
            rows.withColumns(to_column_map(map_lookups)) if map_lookups else rows
        )
        join_cols = [column for column in output_cols if column not in self._constants]
        for column in sorted(join_cols, key=lambda name: -self.sizes[name].bytes):
            join_key = f"_key_{column}"
            entries_df = self.entries.filter(f"column_name = '{column}'")
            lookup_df = entries_df.selectExpr(
                f"category AS {join_key}", f"code AS {codes[column]}"
            )
            keyed_df = encoded_df.selectExpr("*", f"string({column}) AS {join_key}")
            encoded_df = lookup.Lookup(
                lookup_df, (join_key,), self.sizes[column].bytes
            ).attach(keyed_df)
        if as_feature:
            codes = {
                c: f"double(coalesce({sql}, {self.sizes[c].values}))"
                for c, sql in codes.items()
            }
        return encoded_df.selectExpr(
            *map(quoted, rows.columns),
            *(f"{codes[c]} AS {name}" for c, name in output_cols.items()),
        )

    @cached_property
    def _constants(self) -> dict[str, str]:
        """A SQL map literal, ordered by code, for each column within ``CONSTANT_LIMIT``."""
        small_dictionaries = {
            column: {}
            for column, size in self.sizes.items()
            if size.values <= CONSTANT_LIMIT.values
            and size.bytes <= CONSTANT_LIMIT.bytes
        }
        if small_dictionaries:
            entries_df = self.entries.filter(
                f"array_contains({string_array_literal(small_dictionaries)}, column_name)"
            )
            entries = entries_df.select("code", "column_name", "category").collect()
            for code, column, value in sorted(entries):
                small_dictionaries[column][value] = code
        return {
            column: f"from_json({string_literal(json.dumps(codes))}, 'map<string,bigint>')"
            for column, codes in small_dictionaries.items()
        }


def _size_aggregates(columns: Sequence[str]) -> dict[str, str]:
    return {
        column: f"array(count_if(column_name = '{column}'),"
        f" coalesce(sum(IF(column_name = '{column}', {_ENTRY_BYTES}, 0)), 0))"
        for column in columns
    }


def aggregate_by_category(
    rows: DataFrame, columns: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute named SQL aggregates per distinct non-null value of each column in a single pass.

    Values are compared as exact strings and partially aggregated before the shuffle.
    """
    string_exprs = ", ".join(f"string({column})" for column in columns)
    return (
        rows.selectExpr(
            "*", f"posexplode(array({string_exprs})) AS (_column, category)"
        )
        .filter("category IS NOT NULL")
        .groupBy("_column", "category")
        .agg(*to_aliased_columns(aggregates))
        .selectExpr(
            f"{string_array_literal(columns)}[_column] AS column_name",
            "category",
            *aggregates,
        )
    )


def assign_frequency_codes(
    counts: DataFrame, count: str, code_col: str, row_count: int
) -> DataFrame:
    """Assign zero-based codes per column by descending count, breaking ties in byte order."""
    ranked_df = rank_rows(
        counts, [desc(count), "category"], code_col, ["column_name"], row_count
    )
    return ranked_df.withColumn(code_col, expr(f"{code_col} - 1"))


def build_frequency_dictionary(
    rows: DataFrame, columns: Sequence[str]
) -> CategoryDictionary:
    """Build a dictionary of zero-based codes by descending frequency, with counts in ``n``.

    Numbers are encoded as strings, so on a tie ``10000`` precedes ``9999``.
    """
    values = DistinctValues.of(rows, columns, {"n": "count(*)"})
    entries_df = assign_frequency_codes(values.table, "n", "code", values.count)
    return CategoryDictionary(materialize(entries_df), values.sizes)


def find_first_occurrences(
    rows: DataFrame, columns: Sequence[str], position: str
) -> DistinctValues:
    """Return each distinct value with ``first_offset``, its minimum of the unique ``position``."""
    return DistinctValues.of(rows, columns, {"first_offset": f"min({position})"})


def assign_first_seen_codes(
    values: DataFrame, row_count: int, last_codes: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign sequential codes to each column's values in ``first_offset`` order.

    Codes continue after the column's entry in ``last_codes``, or start at 0 if it has none.
    """
    ranked_df = rank_rows(values, ["first_offset"], "code", ["column_name"], row_count)
    last_codes_expr = (
        f"from_json('{json.dumps(last_codes or {})}', 'map<string,bigint>')"
    )
    return ranked_df.withColumn(
        "code", expr(f"coalesce({last_codes_expr}[column_name], -1) + code")
    )


def build_first_seen_dictionary(
    rows: DataFrame, columns: Sequence[str], position: str
) -> CategoryDictionary:
    """Build a dictionary of zero-based codes, ordered by the unique integer column ``position``."""
    values = find_first_occurrences(rows, columns, position)
    return CategoryDictionary(
        materialize(assign_first_seen_codes(values.table, values.count)), values.sizes
    )
