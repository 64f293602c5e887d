"""Queries for CSV ingestion and the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareline.models.stages import FareFeaturizer
from fareline.operators import cleaning, headers
from fareline.plans.deliveries import (
    CurrentFares,
    infer_file_types,
    overwrite_by_header,
)
from fareline.plans.lakehouse import Lakehouse
from fareline.schema import FEATURE_COLUMNS, RAW_COLUMNS
from fareline.sources.catalog import restore_csv_folder, read_csv_lines, read_table
from fareline.sources.folders import read_csv_files
from fareline.sources.tables import overwrite_table
from fareline.streaming.ingest import CsvIngest
from fareline.streaming.replay import replay_csv_files, split_into_two_batches
from fareline.workspace import new_folder, repartition_if_needed

# The twelve standard columns, plus the optional ones that some files include as a thirteenth.
DELIVERED_COLUMNS = (*RAW_COLUMNS, "currency", "seats_left")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_csv_lines")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its values.

    A numeric column inferred as ``string`` indicates that the file contains unparseable values.
    """
    return infer_file_types(spark, restore_csv_folder(spark, data_dir))


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV rows as strings with their source file names, for inspection before loading."""
    return read_csv_files(spark, restore_csv_folder(spark, data_dir))


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each CSV row to the declared schema and count its numeric parse errors.

    Unparseable numbers become null and the row is retained, so a bad value never fails the load.
    """
    raw_df = cleaning.parse_csv_lines(read_csv_lines(spark, data_dir))
    error_count_expr = f"{cleaning.PARSE_ERROR_COUNT} AS n_unreadable"
    return cleaning.cast_fares(raw_df, before=["file_name"], after=[error_count_expr])


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV rows into the bronze table as strings.

    No casts or filters are applied, so downstream layers can be rebuilt under new rules without
    the source files.
    """
    lakehouse = Lakehouse(spark, new_folder(spark, "lake"))
    return lakehouse.load_bronze(restore_csv_folder(spark, data_dir))


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from bronze rows with non-null days left, destination and flight."""
    lakehouse = Lakehouse(spark, new_folder(spark, "lake"))
    return lakehouse.refine_silver(
        lakehouse.load_bronze(restore_csv_folder(spark, data_dir))
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver layer's required-field filter to the typed fares table."""
    return cleaning.filter_required_fields(read_table(spark, data_dir, "fares"))


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from valid typed fares.

    Features are stored as MLlib vectors and returned as arrays.
    """
    fares_df = cleaning.filter_valid_fares(read_table(spark, data_dir, "fares"))
    encoded_df = FareFeaturizer(withLabel=True).fit(fares_df).transform(fares_df)
    gold_df = encoded_df.select("price", *FEATURE_COLUMNS.values(), "features", "label")
    stored_df = overwrite_table(gold_df, new_folder(spark, "gold"))
    return stored_df.withColumn("features", vector_to_array("features"))


def schema_merge_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with a ``currency`` column, then overwrite the table with the remaining files.

    The overwrite merges schemas: it replaces the first load's rows but preserves its columns.
    """
    lines_df = _read_lines(spark, data_dir)
    headers_df, num_fields = headers.parse_header_fields(lines_df.filter("line_no = 1"))
    currency_files_df = headers_df.filter("column_name = 'currency'").select(
        "file_name"
    )
    table_path = new_folder(spark, "layer")
    for join_type in ("left_semi", "left_anti"):
        batch_headers_df = headers_df.join(currency_files_df, "file_name", join_type)
        stored_df = overwrite_by_header(
            repartition_if_needed(lines_df),
            batch_headers_df,
            num_fields,
            table_path,
            DELIVERED_COLUMNS,
        )
    missing_columns = {
        name: lit(None) for name in DELIVERED_COLUMNS if name not in stored_df.columns
    }
    return stored_df.withColumns(missing_columns).select(
        *(col(c).cast("string") for c in DELIVERED_COLUMNS)
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines rejected by silver or gold, each with its first failed check.

    The file name, line number and raw text are included so the supplier can correct the line.
    """
    rejected_df = cleaning.get_rejected_lines(read_csv_lines(spark, data_dir))
    return overwrite_table(rejected_df, new_folder(spark, "quarantine"))


def layer_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line count and its row count in each layer.

    An unusually large drop between layers may indicate that the file's export format has changed.
    """
    return cleaning.count_rows_by_layer(read_csv_lines(spark, data_dir))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files incrementally as they arrive and return the silver table.

    Each file is appended exactly once, even across restarts, so new files do not require a full
    rebuild of the layers.
    """
    ingest_dir = new_folder(spark, "ingest")
    landing_dir = f"{ingest_dir}/inbox"
    replay_csv_files(
        lambda: CsvIngest(ingest_dir).start(spark, landing_dir),
        _read_lines(spark, data_dir),
        landing_dir,
    )
    return CsvIngest(ingest_dir).silver.read(spark)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV files in order and return the latest record for each ``row_index``.

    Suppliers correct a fare by resending it with the same ``row_index``, replacing the entire row.
    """
    table = CurrentFares(new_folder(spark, "current"))
    for batch_df in split_into_two_batches(_read_lines(spark, data_dir)):
        table.merge(repartition_if_needed(batch_df))
    return table.read(spark)
