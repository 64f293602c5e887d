"""Small summary tables maintained incrementally from the results topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import error_metric_exprs
from fareline.operators.errors import ABSOLUTE_ERROR, get_latest_per_airline
from fareline.operators.profiles import quantile_aggregates, value_counts
from fareline.sources import messages
from fareline.sources.tables import SnapshotTable
from fareline.sources.topics import Topic
from fareline.streaming.runner import Batch, consume_in_order, start_stream

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def _start_upsert_stream(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    table: SnapshotTable,
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert(batch: Batch) -> None:
        existing_df = table.read(batch.spark, batch.number).withColumn(
            "_is_new", lit(False)
        )
        combined_df = existing_df.unionByName(
            batch.rows.withColumn("_is_new", lit(True))
        )
        latest_values = [
            max_by(c, "_is_new").alias(c)
            for c in batch.rows.columns
            if c not in key_columns
        ]
        table.save(combined_df.groupBy(*key_columns).agg(*latest_values), batch.number)

    return start_stream(aggregated_df, root, upsert, every, mode="update")


class HourlyErrors:
    """Bias, MSE and MAE, grouped by the hour each message was sent.

    There is no watermark, so late messages are always counted; the state is one row per hour.
    """

    def __init__(self, root: str) -> None:
        self._root = root
        self.table = SnapshotTable(
            f"{root}/hours",
            "hour_start timestamp_ntz, n bigint, bias double, mse double, mae double",
        )

    def start(
        self, spark: SparkSession, results_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the results topic from the earliest offset."""
        hourly_df = (
            messages.results(results_topic.subscribe(spark, self._root))
            .groupBy(expr(f"{messages.SENT_HOUR} AS hour_start"))
            .agg(
                *to_aliased_columns(error_metric_exprs("true_value", "predicted_value"))
            )
        )
        return _start_upsert_stream(
            hourly_df, ["hour_start"], self.table, self._root, every
        )


class ErrorQuantiles:
    """Median and tail quantiles of absolute error, from one mergeable sketch per airline."""

    def __init__(self, root: str) -> None:
        self._root = root
        quantile_fields = ", ".join(f"{name} double" for name in ERROR_QUANTILES)
        self.table = SnapshotTable(
            f"{root}/airlines", f"airline string, n bigint, {quantile_fields}"
        )

    def start(
        self, spark: SparkSession, results_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the results topic from the earliest offset."""
        quantiles_df = (
            messages.results(results_topic.subscribe(spark, self._root))
            .filter("airline IS NOT NULL")
            .groupBy("airline")
            .agg(
                *to_aliased_columns(
                    {
                        "n": "count(*)",
                        **quantile_aggregates(ABSOLUTE_ERROR, ERROR_QUANTILES),
                    }
                )
            )
        )
        return _start_upsert_stream(
            quantiles_df, ["airline"], self.table, self._root, every
        )


class AirlineCounts:
    """Result counts per airline, for dashboards that need only this panel."""

    def __init__(self, root: str) -> None:
        self._root = root
        self.table = SnapshotTable(f"{root}/airlines", "airline string, n bigint")

    def start(
        self, spark: SparkSession, results_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the results topic from the earliest offset."""
        counts_df = value_counts(
            messages.results(results_topic.subscribe(spark, self._root)), "airline"
        )
        return _start_upsert_stream(
            counts_df, ["airline"], self.table, self._root, every
        )


class LatestPredictions:
    """The latest ``count`` results per airline, by offset. The table is the only state."""

    def __init__(self, root: str, count: int = 5) -> None:
        self._root = root
        self._count = count
        self.table = SnapshotTable(
            f"{root}/latest",
            "airline string, recency int, msg_offset bigint,"
            " true_value double, predicted_value double",
        )

    def start(
        self, spark: SparkSession, results_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the results topic from the earliest offset."""
        return consume_in_order(spark, results_topic, self._root, self._step, every)

    def _step(self, batch: Batch) -> None:
        existing_df = self.table.read(batch.spark, batch.number).drop("recency")
        combined_df = (
            messages.results(batch.rows).drop("sent_at").unionByName(existing_df)
        )
        self.table.save(get_latest_per_airline(combined_df, self._count), batch.number)
