"""Per-flight analytics on the raw topic: price trends and the most frequent flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.lookup import Lookup
from fareline.operators.running import Span, compute_final_totals
from fareline.operators.trends import (
    REGRESSION_STATS,
    REGRESSION_STATS_SCHEMA,
    compute_regression_stats,
    fit_running_regression,
)
from fareline.sources import files, messages
from fareline.sources.tables import AppendTable, VersionStore
from fareline.sources.topics import Topic
from fareline.streaming.runner import (
    Batch,
    BatchStateStore,
    consume_in_order,
    start_stream,
)
from fareline.workspace import (
    cached,
    run_concurrently,
    create_local_df,
    repartition_if_needed,
)

_FLIGHT_KEY = ("flight",)

# Per-batch totals are compacted into one row per flight after this many batches.
FOLD_BATCHES = 64


class _FlightTotals:
    """Additive per-flight totals. Batches append deltas; each compaction starts a new directory."""

    _SCHEMA = f"flight string, {REGRESSION_STATS_SCHEMA}, batch_no bigint"

    def __init__(self, path: str) -> None:
        self._folds = VersionStore(path)

    def before(self, batch: Batch) -> DataFrame:
        """Return the totals from earlier batches, up to ``FOLD_BATCHES`` rows per flight."""
        table = self._table(batch.number)
        if batch.number >= FOLD_BATCHES and not files.exists(batch.spark, table.path):
            self._fold(batch)
        return table.read(batch.spark).filter(f"batch_no < {batch.number}")

    def add(self, batch: Batch, totals_df: DataFrame) -> None:
        """Append the totals for a single batch."""
        self._table(batch.number).append(
            _with_batch_number(totals_df, batch.number), batch.segment
        )

    def _table(self, number: int) -> AppendTable:
        return AppendTable(self._folds.path(number // FOLD_BATCHES), self._SCHEMA)

    def _fold(self, batch: Batch) -> None:
        previous_df = self._table(batch.number - FOLD_BATCHES).read(batch.spark)

        def write_compacted(staging_path: str) -> bool:
            AppendTable(staging_path, self._SCHEMA).append(
                _with_batch_number(
                    _aggregate_flight_totals(previous_df), batch.number - 1
                )
            )
            return True

        self._folds.add(
            files.create_if_absent(
                batch.spark, self._table(batch.number).path, write_compacted
            )
        )


class FlightTrends:
    """Predicts each offer's price with a per-flight online linear regression on days left.

    A keyed stateful operator would route all offers for a hot key through one task. To avoid that
    skew, running totals are computed in blocks and the per-flight totals are stored in a table.
    Each batch shuffles and writes totals only for the flights it contains.
    """

    def __init__(self, root: str) -> None:
        self._root = root
        self._totals = _FlightTotals(f"{root}/flights")
        self.table = AppendTable(
            f"{root}/predictions",
            "msg_offset bigint, flight string, n bigint, true_value double, predicted_value double",
        )

    def start(
        self, spark: SparkSession, raw: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Consume the raw topic from the earliest offset."""
        return consume_in_order(spark, raw, self._root, self._step, every)

    def _step(self, batch: Batch) -> None:
        fields = ["flight", "days_left", "price"]
        parsed_df = (
            messages.extract_offers(repartition_if_needed(batch.rows), fields)
            .select("msg_offset", *fields)
            .dropna()
        )
        with cached(parsed_df) as offers_df:
            offset_bounds = Span.of(offers_df, "msg_offset")
            previous_totals_df, totals_df = None, compute_regression_stats(
                offers_df, "days_left", "price", _FLIGHT_KEY
            )
            if batch.number:
                batch_lookup = Lookup.of(totals_df, _FLIGHT_KEY)
                previous_totals_df, totals_df = (
                    _aggregate_flight_totals(
                        batch_lookup.matched(self._totals.before(batch))
                    ),
                    batch_lookup.table,
                )
            predictions_df = fit_running_regression(
                offers_df,
                "msg_offset",
                "days_left",
                "price",
                offset_bounds,
                _FLIGHT_KEY,
                previous_totals_df,
            ).withColumnsRenamed(
                {"price": "true_value", "prediction": "predicted_value"}
            )
            run_concurrently(
                batch.spark,
                lambda: self.table.append(predictions_df, batch.segment),
                lambda: self._totals.add(batch, totals_df),
            )


def _aggregate_flight_totals(totals_df: DataFrame) -> DataFrame:
    return compute_final_totals(totals_df, REGRESSION_STATS, _FLIGHT_KEY)


def _with_batch_number(totals_df: DataFrame, batch_number: int) -> DataFrame:
    return totals_df.withColumn("batch_no", lit(batch_number))


class FrequentFlights:
    """Tracks frequent flights in a mergeable Misra-Gries summary of at most ``counters`` entries.

    Counts are never overestimated, and are underestimated by at most ``total / (counters + 1)``.
    """

    def __init__(self, root: str, counters: int = 1000) -> None:
        self._root = root
        self._counters = counters
        self._summary = BatchStateStore(f"{root}/summary")

    def start(
        self, spark: SparkSession, raw: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Consume the raw topic from the earliest offset."""
        return start_stream(
            raw.subscribe(spark, self._root), self._root, self._step, every
        )

    def _step(self, batch: Batch) -> None:
        total, counts = self._summary.before(batch) or (0, {})
        offers_df = messages.extract_offers(
            repartition_if_needed(batch.rows), ["flight"]
        ).filter("flight IS NOT NULL")
        combined_df = offers_df.selectExpr("flight", "1L AS n").union(
            create_local_df(
                batch.spark, list(counts.items()), "flight string, n bigint"
            )
        )
        # The rollup adds a grand total row with a null flight, which is always in the top counts.
        rollup_df = combined_df.rollup("flight").agg(F.sum("n").alias("n"))
        top_counts = dict(
            rollup_df.orderBy(desc("n"), "flight").limit(self._counters + 2).collect()
        )
        total += (top_counts.pop(None, 0) or 0) - sum(counts.values())
        decrement = min(top_counts.values()) if len(top_counts) > self._counters else 0
        updated_counts = {
            flight: n - decrement for flight, n in top_counts.items() if n > decrement
        }
        self._summary.save(batch, (total, updated_counts))

    def report(self, spark: SparkSession, share: float = 0.01) -> DataFrame:
        """Return all flights with at least ``share`` of the messages, and possibly some just below."""
        total, counts = self._summary.latest(spark) or (0, {})
        threshold = total * (share - 1 / (self._counters + 1))
        rows = [(flight, n, total) for flight, n in counts.items() if n >= threshold]
        return create_local_df(
            spark, rows, "flight string, n_estimate bigint, n_total bigint"
        )
