"""Dashboard tables, updated incrementally from the result and metric topics."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.names import to_column_map
from fareline.functions.numbers import literal
from fareline.operators.histogram import count_by_bin
from fareline.operators.profiles import value_counts
from fareline.operators.running import Span, number_rows, compute_running_totals
from fareline.sources import messages
from fareline.sources.tables import AppendTable, SnapshotTable
from fareline.sources.topics import Topic
from fareline.streaming.runner import Batch, BatchStateStore, consume_in_order
from fareline.workspace import (
    cached,
    run_concurrently,
    compute_aggregates,
    observe_aggregates,
    repartition_if_needed,
)

LAST_PREDICTIONS = 5

SERIES_SCHEMA = (
    "msg_offset bigint, seq_no bigint, true_value double, predicted_value double"
)


class BatchStats(NamedTuple):
    """A batch's row count, offset range, and the min and max of one column."""

    n: int
    span: Span
    least: float | None
    greatest: float | None

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> BatchStats:
        """Compute all statistics in a single pass."""
        agg_exprs = {
            "n": "count(*)",
            "least": f"min({value_col})",
            "greatest": f"max({value_col})",
        }
        stats = compute_aggregates(df, agg_exprs | Span.figures("msg_offset"))
        return cls(span=Span(stats.pop("first"), stats.pop("last")), **stats)


class ErrorSeries:
    """Stores squared errors in offset order, along with the running mean squared error."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._totals = BatchStateStore(f"{root}/totals")
        self.table = AppendTable(
            f"{root}/series",
            "msg_offset bigint, seq_no bigint, sq_error double, running_mse double",
        )

    def start(
        self, spark: SparkSession, metrics: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Consume the metric topic from the earliest offset."""

        def process_batch(batch: Batch) -> None:
            with cached(
                messages.extract_squared_errors(repartition_if_needed(batch.rows))
            ) as errors_df:
                self.add(batch, errors_df, BatchStats.of(errors_df, "sq_error"))

        return consume_in_order(spark, metrics, self._root, process_batch, every)

    def add(self, batch: Batch, errors_df: DataFrame, stats: BatchStats) -> None:
        """Append a batch's ``sq_error`` values. ``errors_df`` is scanned more than once."""
        if not stats.n:
            return
        previous_count, previous_sum = self._totals.before(batch) or (0, 0.0)
        running_totals_df = compute_running_totals(
            errors_df.selectExpr(
                "msg_offset", "sq_error", "1L AS n", "sq_error AS total"
            ),
            "msg_offset",
            {"n": "sum", "total": "sum"},
            stats.span,
        )
        series_df = running_totals_df.selectExpr(
            "*",
            f"n + {previous_count} AS seq_no",
            f"(total + {literal(previous_sum)}) / (n + {previous_count}) AS running_mse",
        )
        observed_df, observation = observe_aggregates(
            series_df, {"sum": "sum(sq_error)"}
        )
        self.table.append(observed_df, batch.segment)
        self._totals.save(
            batch, (previous_count + stats.n, previous_sum + observation.get["sum"])
        )


class Monitor:
    """Maintains ``series``, ``last``, ``airlines``, ``histogram`` and ``errors`` under ``root``."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._totals = BatchStateStore(f"{root}/totals")
        self.series = AppendTable(f"{root}/series", SERIES_SCHEMA)
        self.last = SnapshotTable(f"{root}/last", SERIES_SCHEMA)
        self.airlines = SnapshotTable(f"{root}/airlines", "airline string, n bigint")
        self.histogram = SnapshotTable(
            f"{root}/histogram",
            "bin_no int, lower_edge double, upper_edge double, n bigint",
        )
        self._price_counts = SnapshotTable(
            f"{root}/prices", "true_value double, n bigint"
        )
        self.errors = ErrorSeries(f"{root}/errors")

    def start(
        self,
        spark: SparkSession,
        results: Topic,
        metrics: Topic,
        every: str | None = None,
    ) -> list[StreamingQuery]:
        """Consume both topics from their earliest offsets, skipping invalid messages."""

        def process_batch(batch: Batch) -> None:
            with cached(
                messages.results(repartition_if_needed(batch.rows))
            ) as results_df:
                self.add(batch, results_df, BatchStats.of(results_df, "true_value"))

        return [
            consume_in_order(spark, results, self._root, process_batch, every),
            self.errors.start(spark, metrics, every),
        ]

    def add(self, batch: Batch, results_df: DataFrame, stats: BatchStats) -> None:
        """Update the four result tables from a batch and its ``true_value`` statistics."""
        if not stats.n:
            return
        previous_totals = self._totals.before(batch) or {**stats._asdict(), "n": 0}
        totals = {
            "n": previous_totals["n"] + stats.n,
            "least": min(previous_totals["least"], stats.least),
            "greatest": max(previous_totals["greatest"], stats.greatest),
        }
        run_concurrently(
            batch.spark,
            lambda: self._extend_series(
                batch, results_df, stats.span, previous_totals["n"]
            ),
            lambda: self._refresh_last(batch, results_df, totals["n"]),
            lambda: self._refresh_airlines(batch, results_df),
            lambda: self._refresh_histogram(batch, results_df, previous_totals, totals),
        )
        self._totals.save(batch, totals)

    def _extend_series(
        self,
        batch: Batch,
        results_df: DataFrame,
        offset_bounds: Span,
        previous_count: int,
    ) -> None:
        points_df = results_df.select("msg_offset", "true_value", "predicted_value")
        numbered_df = number_rows(points_df, "msg_offset", "seq_no", offset_bounds)
        self.series.append(
            numbered_df.withColumn("seq_no", col("seq_no") + previous_count),
            batch.segment,
        )

    def _refresh_last(
        self, batch: Batch, results_df: DataFrame, total_count: int
    ) -> None:
        latest_df = (
            results_df.orderBy(desc("msg_offset"))
            .limit(LAST_PREDICTIONS)
            .selectExpr(
                "msg_offset",
                f"{total_count + 1}L - row_number() OVER (ORDER BY msg_offset DESC) AS seq_no",
                "true_value",
                "predicted_value",
            )
        )
        combined_df = latest_df.union(self.last.read(batch.spark, batch.number))
        self.last.save(
            combined_df.filter(f"seq_no > {total_count - LAST_PREDICTIONS}").coalesce(
                1
            ),
            batch.number,
        )

    def _refresh_airlines(self, batch: Batch, results_df: DataFrame) -> None:
        combined_df = value_counts(results_df, "airline").union(
            self.airlines.read(batch.spark, batch.number)
        )
        self.airlines.save(
            combined_df.groupBy("airline").agg(F.sum("n").alias("n")), batch.number
        )

    def _refresh_histogram(
        self, batch: Batch, results_df: DataFrame, previous_totals: dict, totals: dict
    ) -> None:
        """Merge the batch into the stored bins, or rebin in the rare case of a new min or max."""
        bounds = to_column_map(
            {name: literal(totals[name]) for name in ("least", "greatest")}
        )
        prices_df = results_df.selectExpr("true_value", "1L AS n")
        if all(previous_totals[name] == totals[name] for name in bounds):
            stored_bins_df = self.histogram.read(batch.spark, batch.number)
            combined_df = count_by_bin(
                prices_df.withColumns(bounds), "true_value"
            ).union(stored_bins_df)
            bins_df = combined_df.groupBy("bin_no", "lower_edge", "upper_edge").agg(
                F.sum("n").alias("n")
            )
        else:
            all_prices_df = prices_df.union(
                self._earlier_prices(batch, previous_totals["n"])
            )
            bins_df = count_by_bin(
                all_prices_df.withColumns(bounds), "true_value", weight="n"
            )
        self.histogram.save(bins_df, batch.number)

    def _earlier_prices(self, batch: Batch, previous_count: int) -> DataFrame:
        """Update and return per-price counts for earlier batches, reading only uncounted results."""
        counts_df = self._price_counts.read(batch.spark, batch.number)
        last_counted_seq_no = compute_aggregates(
            counts_df, {"n": "coalesce(sum(n), 0)"}
        )["n"]
        uncounted_df = self.series.read(batch.spark).filter(
            col("seq_no").between(last_counted_seq_no + 1, previous_count)
        )
        combined_df = counts_df.union(uncounted_df.selectExpr("true_value", "1L AS n"))
        self._price_counts.save(
            combined_df.groupBy("true_value").agg(F.sum("n").alias("n")), batch.number
        )
        return self._price_counts.read(batch.spark, batch.number + 1)

    def panels(self, spark: SparkSession) -> DataFrame:
        """Union all five tables under one schema: ``panel``, ``item``, ``n``, ``x`` and ``y``."""
        prediction_cols = ("msg_offset", "seq_no", "true_value", "predicted_value")
        panel_specs = {
            "series": (self.series, prediction_cols),
            "last": (self.last, prediction_cols),
            "mse": (self.errors.table, ("msg_offset", "seq_no", "sq_error", "NULL")),
            "airlines": (self.airlines, ("airline", "n", "NULL", "NULL")),
            "histogram": (self.histogram, ("bin_no", "n", "lower_edge", "upper_edge")),
        }
        return reduce(
            DataFrame.union,
            (
                table.read(spark).selectExpr(
                    f"'{panel}' AS panel",
                    f"string({item}) AS item",
                    f"{n} AS n",
                    f"double({x}) AS x",
                    f"double({y}) AS y",
                )
                for panel, (table, (item, n, x, y)) in panel_specs.items()
            ),
        )
