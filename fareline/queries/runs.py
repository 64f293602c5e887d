"""Queries on job timing logs and training run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import run_logs, run_metrics
from fareline.sources.catalog import read_table
from fareline.sources.experiments import ExperimentStore, filter_valid_reports
from fareline.workspace import new_folder


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_logs.parse_log_entries(read_table(spark, data_dir, "run_log_lines"))


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runtime and memory usage of each logged run.

    A line counts as a run if it contains both values as decimals. Other lines, such as warnings,
    are skipped.
    """
    runs = run_logs.runs(_read_log_entries(spark, data_dir))
    return runs.select("config", "line_no", "time_seconds", "ram_mb")


def run_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, mean runtime and mean memory usage per configuration."""
    means = run_logs.compute_config_means(_read_log_entries(spark, data_dir))
    return means.select("config", "n_runs", "mean_time", "mean_ram")


def kde_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density estimates of runtime and memory per configuration.

    Unlike a mean, a density reveals bimodality, such as separate clusters of fast and slow runs.
    """
    return run_logs.compute_config_densities(_read_log_entries(spark, data_dir))


def run_config_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank configurations by runtime and memory, with speedup over a single unoptimized node."""
    return run_logs.compare_configs(_read_log_entries(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record metric reports in the experiment store and return each run's latest values.

    When a metric is reported more than once, the store retains the earlier reports as history.
    """
    store = ExperimentStore(spark, new_folder(spark, "tracking"))
    store.adopt(read_table(spark, data_dir, "experiments"))
    store.record(read_table(spark, data_dir, "run_metrics"))
    return run_metrics.get_latest_metrics(store.reports(), store.experiments())


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three runs with the lowest MSE in each experiment.

    Runs are ranked by their latest reports. The top runs are the candidates for deployment.
    """
    return run_metrics.get_best_runs(
        filter_valid_reports(read_table(spark, data_dir, "run_metrics"))
    )
