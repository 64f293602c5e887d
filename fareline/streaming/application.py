"""The end-to-end streaming application as a single query: encoder, online model and monitor.

Each micro-batch flows through all three stages as a DataFrame, so messages are parsed only once.
The intermediate topics are still published for other consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.cleaning import drop_nulls
from fareline.operators.running import Span, compute_running_totals
from fareline.sources import messages
from fareline.sources.tables import AppendTable
from fareline.sources.topics import (
    ENCODED_TOPIC,
    METRIC_TOPIC,
    RESULT_TOPIC,
    FolderTopic,
    Topic,
)
from fareline.streaming.encoder import StreamingEncoder
from fareline.streaming.model import ALL_FIELDS, OnlineModel, publish_predictions
from fareline.streaming.monitor import BatchStats, Monitor
from fareline.streaming.quarantine import AcceptedBatch
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import alongside, cached, run_concurrently


class Application:
    """Runs the pipeline, storing state, tables and any default folder topics under ``root``.

    ``feed`` holds every prediction with ``airline_count``, the running count for its airline.
    """

    def __init__(
        self,
        root: str,
        encoded: Topic | None = None,
        results: Topic | None = None,
        metrics: Topic | None = None,
    ) -> None:
        self._root = root
        self.encoded = encoded or FolderTopic(f"{root}/topics/{ENCODED_TOPIC}")
        self.results = results or FolderTopic(f"{root}/topics/{RESULT_TOPIC}")
        self.metrics = metrics or FolderTopic(f"{root}/topics/{METRIC_TOPIC}")
        self.encoder = StreamingEncoder(f"{root}/encoder")
        self.model = OnlineModel(f"{root}/model", ALL_FIELDS)
        self.monitor = Monitor(f"{root}/monitor")
        self.feed = AppendTable(
            f"{root}/feed",
            "msg_offset bigint, airline string, airline_count bigint,"
            " true_value double, predicted_value double, sq_error double",
        )

    @property
    def outputs(self) -> dict[str, Topic]:
        """The three output topics, keyed by their default names."""
        return {
            ENCODED_TOPIC: self.encoded,
            RESULT_TOPIC: self.results,
            METRIC_TOPIC: self.metrics,
        }

    def start(
        self, spark: SparkSession, raw_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Start consuming the raw topic from the earliest offset."""
        return consume_in_order(spark, raw_topic, self._root, self._step, every)

    def _step(self, batch: Batch) -> None:
        with self.encoder.encoded(batch) as offers:
            envelopes = messages.build_envelope_messages(offers.rows)
            valid_df = drop_nulls(offers.rows, [*ALL_FIELDS, "price"])
            with (
                alongside(
                    batch.spark, lambda: self.encoded.publish(envelopes, batch.segment)
                ),
                cached(
                    valid_df.select("msg_offset", "airline", *ALL_FIELDS, "price")
                ) as valid_df,
            ):
                stats = BatchStats.of(valid_df, "price")
                if not stats.n:
                    return
                predictions = self.model.process(
                    batch, AcceptedBatch(valid_df, stats.n, stats.span)
                )
        run_concurrently(
            batch.spark,
            lambda: publish_predictions(batch, predictions, self.results, self.metrics),
            lambda: self.monitor.add(batch, predictions, stats),
            lambda: self.monitor.errors.add(batch, predictions, stats),
            lambda: self._extend_feed(batch, predictions, stats.span),
        )

    def _extend_feed(self, batch: Batch, predictions: DataFrame, bounds: Span) -> None:
        previous_counts_df = self.monitor.airlines.read(batch.spark, batch.number)
        counts_df = predictions.withColumn("n", lit(1)).unionByName(
            previous_counts_df, True
        )
        running_counts_df = compute_running_totals(
            counts_df, "msg_offset", {"n": "sum"}, bounds, ["airline"]
        )
        feed_df = running_counts_df.filter("msg_offset IS NOT NULL").withColumnRenamed(
            "n", "airline_count"
        )
        self.feed.append(feed_df, batch.segment)
