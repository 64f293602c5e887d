"""Table-backed tracking of experiments, run metrics and models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fareline.functions.numbers import is_finite
from fareline.schema import EXPERIMENT_SCHEMA, REPORT_SCHEMA
from fareline.sources.tables import AppendTable
from fareline.workspace import run_concurrently, create_local_df


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports whose metric value is finite."""
    return reports.filter(is_finite("metric_value"))


def generate_run_id() -> str:
    """Generate a unique ID for a training run."""
    return uuid.uuid4().hex


class ExperimentStore:
    """Tracking store backed by two append-only tables and one model directory per run.

    Supports only one writer at a time. ``is_new_experiment`` flags experiments that were created
    implicitly by their first metric report.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._experiments = AppendTable(
            f"{self._root}/experiments",
            f"{EXPERIMENT_SCHEMA}, is_new_experiment boolean",
        )
        self._reports = AppendTable(f"{self._root}/metrics", REPORT_SCHEMA)

    def experiments(self) -> DataFrame:
        """Return one row per experiment."""
        return self._experiments.read(self._spark)

    def reports(self) -> DataFrame:
        """Return the full history of distinct metric reports."""
        return self._reports.read(self._spark)

    def model_path(self, run_id: str) -> str:
        """Return the path of a run's model."""
        return f"{self._root}/runs/{run_id}/model"

    def adopt(self, experiments: DataFrame) -> None:
        """Import existing experiments, preserving their creation timestamps."""
        self._add_absent(experiments.withColumn("is_new_experiment", lit(False)))

    def record(self, reports: DataFrame) -> None:
        """Append valid reports, skipping duplicates and creating any missing experiments."""
        valid_reports = filter_valid_reports(reports)
        experiments = valid_reports.groupBy("experiment").agg(
            F.min("logged_at").alias("created_at"), lit(True).alias("is_new_experiment")
        )
        existing_reports = self.reports()
        new_reports = valid_reports.distinct().join(
            existing_reports, existing_reports.columns, "left_anti"
        )
        run_concurrently(
            self._spark,
            lambda: self._add_absent(experiments),
            lambda: self._reports.append(new_reports),
        )

    def record_runs(
        self, experiment: str, runs: Mapping[str, Mapping[str, float | None]]
    ) -> None:
        """Record metrics for a small set of runs, keyed by run ID, at the current UTC time."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        reports = [
            (run_id, experiment, metric, value, now)
            for run_id, metrics in runs.items()
            for metric, value in metrics.items()
        ]
        self.record(create_local_df(self._spark, reports, REPORT_SCHEMA))

    def _add_absent(self, experiments: DataFrame) -> None:
        self._experiments.append(
            experiments.join(self.experiments(), "experiment", "left_anti")
        )
