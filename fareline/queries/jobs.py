"""End-to-end batch jobs that run on captured files and tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.numbers import literal
from fareline.models.price_ranges import write_price_ranges
from fareline.operators.features import FEATURE_VECTOR
from fareline.plans.batch_regression import compare_layouts, run_batch_regression
from fareline.plans.lakehouse import Lakehouse, train_from_csv
from fareline.plans.log_report import write_log_report
from fareline.plans.publish import publish_fares
from fareline.sources.catalog import restore_csv_folder, read_table
from fareline.sources.experiments import ExperimentStore
from fareline.sources.folders import restore_text_files
from fareline.sources.messages import PUBLISHED_ROW_NUMBER
from fareline.sources.topics import FolderTopic
from fareline.workspace import new_folder


def _constants(metrics: Mapping[str, float | None]) -> list[str]:
    return [f"{literal(value)} AS {name}" for name, value in metrics.items()]


def batch_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model for price frequency rank on a random 75% of the input fares.

    Return each row used with its train/test assignment, its prediction and the test error metrics.
    """
    output_dir = new_folder(spark, "regression")
    csv_dir = restore_csv_folder(spark, data_dir)
    run = run_batch_regression(
        spark,
        csv_dir,
        f"{output_dir}/runs.txt",
        set_aside_path=f"{output_dir}/set_aside",
    )
    return run.rows.selectExpr(
        "row_index",
        f"{FEATURE_VECTOR} AS features",
        "label",
        "is_train",
        "prediction",
        *_constants(run.errors),
    )


def layout_timing_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the batch job five times per layout and compare mean runtime and memory usage.

    The result shows whether caching the parsed input is worthwhile on the current cluster.
    """
    return compare_layouts(
        spark, restore_csv_folder(spark, data_dir), new_folder(spark, "logs")
    )


def lakehouse_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze, silver and gold layers from the CSV files and return the stored gold table.

    Each layer is a separate table, so an error can be traced to one stage and that layer rebuilt
    from the previous one.
    """
    gold_df, _ = Lakehouse(spark, new_folder(spark, "lake")).build(
        restore_csv_folder(spark, data_dir)
    )
    return gold_df


def lakehouse_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers, train a price regression on gold and log the model and metrics as a run.

    Return each gold row with its random train/test assignment, its prediction and the test error
    metrics.
    """
    output_dir = new_folder(spark, "lake")
    store = ExperimentStore(spark, f"{output_dir}/tracking")
    run = train_from_csv(
        Lakehouse(spark, output_dir), restore_csv_folder(spark, data_dir), store
    )
    return run.rows.selectExpr(
        "price",
        f"{FEATURE_VECTOR} AS features",
        "label",
        "is_train",
        "prediction",
        *_constants(run.errors),
    )


def fare_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a random sample the size of the fares table and return the topic's messages.

    This feeds the streaming jobs from a stored table, using three producer keys.
    """
    topic = FolderTopic(new_folder(spark, "raw"))
    publish_fares(read_table(spark, data_dir, "fares"), topic)
    published_df = topic.read(spark)
    return published_df.selectExpr(
        f"{PUBLISHED_ROW_NUMBER} AS row_index", "msg_key", "payload"
    )


def price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted price and a 90% prediction interval for each held-out fare.

    Intervals are calibrated on the residuals of other fares in the same class. Observed coverage
    per class is written alongside the intervals.
    """
    fares_df = read_table(spark, data_dir, "fares")
    intervals_df, _ = write_price_ranges(fares_df, new_folder(spark, "ranges"))
    return intervals_df


def run_log_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write means and density curves for a directory of timing logs and return the means.

    Logs with no runs are included so that configurations that always fail remain visible.
    """
    output_dir = new_folder(spark, "report")
    log_dir = restore_text_files(
        read_table(spark, data_dir, "run_log_lines"), f"{output_dir}/logs"
    )
    means_df, _ = write_log_report(spark, log_dir, output_dir)
    return means_df
