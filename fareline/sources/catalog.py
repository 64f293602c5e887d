"""Catalog of the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline import schema
from fareline.session import SCAN_SETTINGS, set_defaults
from fareline.sources.folders import restore_csv_files
from fareline.workspace import new_folder, repartition_if_needed

TABLE_SCHEMAS = {
    "fares": schema.FARE_SCHEMA,
    "warmup_fares": schema.ENCODED_FARE_SCHEMA,
    "fare_csv_lines": schema.LINE_SCHEMA,
    "run_log_lines": schema.LINE_SCHEMA,
    "fare_messages": schema.MESSAGE_SCHEMA,
    "encoded_messages": schema.MESSAGE_SCHEMA,
    "result_messages": schema.MESSAGE_SCHEMA,
    "metric_messages": schema.MESSAGE_SCHEMA,
    "run_metrics": schema.REPORT_SCHEMA,
    "experiments": schema.EXPERIMENT_SCHEMA,
    "saved_codes": schema.CODE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job.

    Also applies the library's scan defaults, since queries often use an externally created session.
    """
    set_defaults(spark, SCAN_SETTINGS)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured topic, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured CSV lines, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_needed(read_table(spark, data_dir, "fare_csv_lines"))


def restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the CSV files from their captured lines in a new directory and return its path."""
    lines = read_table(spark, data_dir, "fare_csv_lines")
    return restore_csv_files(lines, new_folder(spark, "delivered"))
