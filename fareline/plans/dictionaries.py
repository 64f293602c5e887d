"""An append-only, first-seen category dictionary persisted in a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.operators.dictionary import (
    CategoryDictionary,
    find_first_occurrences,
    assign_first_seen_codes,
)
from fareline.schema import CATEGORICAL_COLUMNS, FIRST_SEEN_SCHEMA
from fareline.sources.tables import CompactedTable
from fareline.workspace import materialize_with_aggregates, observe_aggregates

_MAX_CODE_AGGREGATES = {
    name: f"max(IF(column_name = '{name}', code, NULL))" for name in CATEGORICAL_COLUMNS
}


class StoredDictionary:
    """Category codes in order of first appearance. A code never changes once it is stored."""

    def __init__(self, path: str) -> None:
        self._table = CompactedTable(path, FIRST_SEEN_SCHEMA)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return all entries; ``first_offset`` is null for those imported by ``start_from``."""
        return self._table.read(spark)

    def start_from(self, codes_df: DataFrame) -> None:
        """Initialize the dictionary with a previous encoder's codes if the table is empty."""
        if self._table.is_empty(codes_df.sparkSession):
            self._table.append(codes_df.withColumn("first_offset", lit(None)))

    def learn(self, offers: DataFrame) -> CategoryDictionary:
        """Append unseen values in a single write and return the entries that encode ``offers``.

        This is idempotent. Stored entries are first filtered to the values in ``offers``, so
        downstream broadcasts and joins do not grow with the dictionary's history.
        """
        spark = offers.sparkSession
        batch_values = find_first_occurrences(offers, CATEGORICAL_COLUMNS, "msg_offset")
        if self._table.is_empty(spark):
            initial_df = self._table.append(
                assign_first_seen_codes(batch_values.table, batch_values.count)
            )
            return CategoryDictionary(initial_df, batch_values.sizes)
        # Collect the maximum codes in the same scan; a maximum is unaffected by task retries.
        stored_df, max_codes = observe_aggregates(
            self.entries(spark), _MAX_CODE_AGGREGATES
        )
        batch_lookup = batch_values.as_lookup()
        existing_df, stats = materialize_with_aggregates(
            batch_lookup.matched(stored_df), {"n": "count(*)"}
        )
        n_new = batch_values.count - stats["n"]
        if not n_new:
            return CategoryDictionary(existing_df, batch_values.sizes)
        # The matched values are a subset of the batch lookup, so its size is a valid upper bound.
        unseen_df = replace(batch_lookup, table=existing_df).unmatched(
            batch_values.table
        )
        added_df = self._table.append(
            assign_first_seen_codes(unseen_df, n_new, max_codes.get)
        )
        return CategoryDictionary(existing_df.unionByName(added_df), batch_values.sizes)
