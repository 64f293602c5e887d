"""Timed batch regression job and a benchmark comparing its two data layouts."""

from __future__ import annotations

import os
import resource
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.numbers import error_metric_exprs
from fareline.models.price_model import FEATURES, fit_regression
from fareline.operators import cleaning, run_logs
from fareline.operators.features import FeatureEncoder
from fareline.operators.splits import split_at_random
from fareline.sources import files
from fareline.sources.folders import (
    LINE_POSITION,
    parse_csv_rows,
    read_text_files,
    scan_lines,
)
from fareline.sources.tables import overwrite_table
from fareline.workspace import (
    alongside,
    is_underpartitioned,
    compute_aggregates,
    materialize_as_parquet,
)


@dataclass(frozen=True)
class BatchRun:
    """Batch job result: valid rows with their split and prediction, test metrics and duration."""

    rows: DataFrame
    errors: dict[str, float | None]
    seconds: float


def run_batch_regression(
    spark: SparkSession,
    input_dir: str,
    log_path: str,
    optimized: bool = True,
    target: str = "label",
    seed: int | None = None,
    set_aside_path: str | None = None,
) -> BatchRun:
    """Encode a directory of fare CSV files, train on 75%, evaluate, and log the elapsed time.

    ``target`` is either ``label`` (the frequency rank of the price) or ``price``. With
    ``optimized``, the files are parsed once, repartitioned if their splits would leave cores idle,
    and materialized as typed columns. Otherwise every pass parses them again. Both layouts give
    the same results for the same seed.

    Rows with missing or invalid numeric values are excluded; they overwrite the quarantine table
    at ``set_aside_path``, if given.
    """
    start_time = time.perf_counter()
    lines = scan_lines(spark, input_dir)
    typed_df = cleaning.cast_fares(parse_csv_rows(lines), after=[LINE_POSITION])
    if optimized:
        if is_underpartitioned(lines):
            typed_df = typed_df.repartition(spark.sparkContext.defaultParallelism)
        typed_df = materialize_as_parquet(typed_df, "typed")
    with alongside(
        spark,
        lambda: _quarantine_invalid_fares(typed_df.drop(LINE_POSITION), set_aside_path),
    ):
        fares = cleaning.filter_valid_numerics(typed_df)
        encoder = FeatureEncoder.fit(fares, with_label=True)
        encoded_df = encoder.transform(
            split_at_random(fares, LINE_POSITION, seed=seed), with_label=True
        )
        split_df = encoded_df.select(
            "row_index", "price", *FEATURES, "label", "is_train"
        )
        predictions_df = fit_regression(
            split_df.filter("is_train"), encoder, target
        ).predict(split_df)
    metric_exprs = error_metric_exprs(target, "prediction")
    metrics = compute_aggregates(
        predictions_df.filter("NOT is_train"),
        {m: metric_exprs[m] for m in ("mse", "mae")},
    )
    elapsed_seconds = time.perf_counter() - start_time
    files.append_line(
        spark,
        log_path,
        run_logs.format_log_line(elapsed_seconds, _get_resident_memory_mb()),
    )
    return BatchRun(predictions_df, metrics, elapsed_seconds)


def _quarantine_invalid_fares(fares: DataFrame, path: str | None) -> None:
    if path is not None:
        overwrite_table(cleaning.filter_invalid_numerics(fares), path)


def _get_resident_memory_mb() -> float:
    """Return this Python process's resident memory, or its peak if ``/proc`` is unavailable."""
    if os.path.exists("/proc/self/statm"):
        with open("/proc/self/statm") as statm:
            return int(statm.read().split()[1]) * resource.getpagesize() / 2**20
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 2**20


def compare_layouts(
    spark: SparkSession, input_dir: str, log_dir: str, nodes: int = 1, repeats: int = 5
) -> DataFrame:
    """Run the batch job with and without the optimized layout, and compare all logs in ``log_dir``.

    The run order alternates so that neither layout benefits from cluster warm-up. ``nodes`` is
    only used to name the logs, so runs on clusters of different sizes can share the directory.
    """
    for iteration in range(repeats):
        for optimized in (False, True) if iteration % 2 else (True, False):
            log_path = f"{log_dir}/{run_logs.format_config_name(nodes, optimized)}{run_logs.LOG_SUFFIX}"
            run_batch_regression(spark, input_dir, log_path, optimized)
    return run_logs.compare_configs(
        run_logs.parse_log_entries(read_text_files(spark, log_dir))
    )
