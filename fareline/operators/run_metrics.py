"""Aggregations over training run metrics: latest values and best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, row_number

from fareline.operators.lookup import Lookup
from fareline.workspace import materialize


def _latest_report_expr(condition: str = "true") -> str:
    """Return a SQL aggregate for the latest report, breaking ties by highest metric value."""
    return f"max(IF({condition}, struct(logged_at, metric_value), NULL))"


def get_latest_metrics(reports_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Return the latest value, report count and experiment metadata for each run's metrics."""
    latest_df = reports_df.groupBy("experiment", "run_id", "metric").agg(
        expr(f"{_latest_report_expr()} AS latest"), count("*").alias("n_reports")
    )
    return (
        Lookup.of(experiments_df, ["experiment"])
        .attach(latest_df)
        .selectExpr(
            "experiment",
            "run_id",
            "metric",
            "latest.metric_value",
            "latest.logged_at",
            "n_reports",
            "created_at AS experiment_created_at",
            "is_new_experiment",
        )
    )


def get_best_runs(reports_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return each experiment's runs with the lowest latest MSE and its count of scored runs."""
    latest_df = reports_df.groupBy("experiment", "run_id").agg(
        expr(_latest_report_expr("metric = 'MSE'"))["metric_value"].alias("mse"),
        expr(_latest_report_expr("metric = 'MAE'"))["metric_value"].alias("mae"),
    )
    scored_df = materialize(latest_df.filter("mse IS NOT NULL"))
    # Spark applies the limit in every task before the shuffle, so large experiments cause no skew.
    rank = row_number().over(Window.partitionBy("experiment").orderBy("mse", "run_id"))
    top_runs_df = scored_df.withColumn("run_rank", rank).filter(f"run_rank <= {limit}")
    run_counts_df = scored_df.groupBy("experiment").agg(count("*").alias("n_runs"))
    return top_runs_df.join(run_counts_df, "experiment").select(
        "experiment", "run_rank", "run_id", "mse", "mae", "n_runs"
    )
