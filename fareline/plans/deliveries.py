"""CSV ingestion jobs: type inference, header-based loading and upserts by row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from fareline.functions.csv_fields import positional_names
from fareline.operators import cleaning, headers, lookup
from fareline.operators.running import Span
from fareline.schema import CSV_ROW_NUMBER, FARE_SCHEMA
from fareline.sources.folders import read_csv_files, read_first_lines
from fareline.sources.tables import AppendTable, overwrite_table
from fareline.workspace import materialize

# Source position of a row version; a greater position means a later version.
_SOURCE_POSITION = "struct(file_name, line_no)"


def infer_file_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values, per CSV file and header field."""
    header_fields, n_columns = headers.parse_header_fields(
        read_first_lines(spark, input_dir)
    )
    raw_df = read_csv_files(spark, input_dir, positional_names(n_columns))
    return headers.infer_column_types(header_fields, raw_df, n_columns)


def overwrite_by_header(
    lines: DataFrame,
    header_fields: DataFrame,
    n_columns: int,
    path: str,
    reserved_names: Sequence[str] = (),
    max_columns: int = headers.COLUMN_LIMIT,
) -> DataFrame:
    """Overwrite a table from the files in ``header_fields``, one string column per header name.

    Existing columns are preserved. ``reserved_names`` are never assigned to a header field that
    differs from them only in case. The whole load is rejected if it exceeds ``max_columns`` names.
    """
    header_fields = materialize(header_fields)
    names = headers.resolve_column_names(
        header_fields, reserved_names, max_columns
    ) or {CSV_ROW_NUMBER: CSV_ROW_NUMBER}
    return overwrite_table(
        headers.parse_rows_by_header(lines, header_fields, n_columns, names), path
    )


class CurrentFares:
    """A merge-on-read table with the latest version of each row number.

    Versions are ordered by file name and then line number, both stored with the row. Merges are
    therefore idempotent and independent of the order in which files arrive.

    Data files are never rewritten. A merge appends only new or updated rows, each with a
    zero-based ``revision``, and reads filter out superseded revisions.
    """

    def __init__(self, path: str) -> None:
        schema = f"{FARE_SCHEMA}, file_name string, line_no bigint, revision int"
        self._table = AppendTable(path, schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows as of the latest merge."""
        return _current(self._table.read(spark)).drop("revision")

    def merge(self, lines: DataFrame) -> None:
        """Upsert CSV lines into the table, keyed by row number.

        Only stored rows with a matching key are compared with the incoming batch. File statistics
        are used to skip files outside the batch's range of row numbers.
        """
        spark = lines.sparkSession
        silver_df = cleaning.filter_required_fields(cleaning.parse_csv_lines(lines))
        versions_df = cleaning.cast_fares(silver_df, after=["file_name", "line_no"])
        updates_df = _get_latest_versions(versions_df.filter("row_index IS NOT NULL"))
        if self._table.is_empty(spark):
            self._table.append(updates_df.withColumn("revision", lit(0)))
            return
        updates_lookup = lookup.Lookup.of(updates_df, ["row_index"])
        bounds = Span.of(updates_lookup.table, "row_index")
        candidates_df = self._table.read(spark).filter(
            col("row_index").between(bounds.first, bounds.last)
        )
        existing_df = (
            updates_lookup.matched(candidates_df)
            .groupBy("row_index")
            .agg(
                expr(f"max({_SOURCE_POSITION}) AS known_origin"),
                expr("max(revision) + 1 AS revision"),
            )
        )
        joined_df = updates_lookup.table.join(existing_df, "row_index", "left").fillna(
            {"revision": 0}
        )
        self._table.append(
            joined_df.filter(f"revision = 0 OR {_SOURCE_POSITION} > known_origin")
        )

    def compact_into(self, spark: SparkSession, path: str) -> CurrentFares:
        """Write only the current rows to a new table that can replace this one.

        Superseded revisions slow down reads, so the copy omits them. Source positions are
        preserved, so later merges behave the same on the copy. This table is not modified.
        """
        compacted = CurrentFares(path)
        if not compacted._table.is_empty(spark):
            raise FileExistsError(path)
        compacted._table.append(self.read(spark).withColumn("revision", lit(0)))
        return compacted


def _current(df: DataFrame) -> DataFrame:
    superseded_df = df.filter("revision > 0").selectExpr(
        "row_index", "revision - 1 AS revision"
    )
    return (
        lookup.Lookup.of(superseded_df, superseded_df.columns)
        .unmatched(df)
        .select(*df.columns)
    )


def _get_latest_versions(df: DataFrame) -> DataFrame:
    # Spark keeps only the latest version of each row per task before the shuffle.
    latest_first = Window.partitionBy("row_index").orderBy(
        desc("file_name"), desc("line_no")
    )
    ranked_df = df.withColumn("_age", row_number().over(latest_first))
    return ranked_df.filter("_age = 1").drop("_age")
