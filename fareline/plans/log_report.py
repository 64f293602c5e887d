"""Summary report for a directory of timing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import run_logs
from fareline.sources.folders import read_text_files
from fareline.sources.tables import overwrite_table
from fareline.workspace import run_concurrently, materialize


def write_log_report(
    spark: SparkSession, log_dir: str, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write the means and density curves of run time and memory for each configuration.

    Returns the stored ``means`` and ``densities`` tables.
    """
    entries_df = run_logs.parse_log_entries(read_text_files(spark, log_dir))
    metrics_df = materialize(
        entries_df.select("config", *run_logs.METRIC_COLUMNS.values())
    )
    means_df, densities_df = run_concurrently(
        spark,
        lambda: overwrite_table(
            run_logs.compute_config_means(metrics_df), f"{output_root}/means"
        ),
        lambda: overwrite_table(
            run_logs.compute_config_densities(metrics_df), f"{output_root}/densities"
        ),
    )
    return means_df, densities_df
