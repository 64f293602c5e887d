"""Hourly topic health metrics: counts of messages, malformed payloads and producer retries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.json_fields import parse_payloads
from fareline.sources.messages import SENT_HOUR
from fareline.sources.tables import SnapshotTable
from fareline.sources.topics import Topic
from fareline.streaming.retries import DeduplicationStore, with_fingerprints
from fareline.streaming.runner import Batch, start_stream
from fareline.workspace import cached


class TopicHealth:
    """Counts messages per topic and event-time hour, including arbitrarily late data.

    A retry can arrive at any time, so every distinct message's fingerprint is retained. Using a
    table rather than the state store lets duplicates be aggregated before the shuffle.
    """

    def __init__(self, root: str) -> None:
        self._root = root
        self._seen = DeduplicationStore(f"{root}/fingerprints")
        self.table = SnapshotTable(
            f"{root}/hours",
            "topic string, hour_start timestamp_ntz,"
            " n_messages bigint, n_malformed bigint, n_retries bigint",
        )

    def start(
        self, spark: SparkSession, topics: Mapping[str, Topic], every: str | None = None
    ) -> StreamingQuery:
        """Consume the given topics from their earliest offsets in a single query."""
        streams = (
            topic.subscribe(spark, f"{self._root}/topics/{name}").withColumn(
                "topic", lit(name)
            )
            for name, topic in sorted(topics.items())
        )
        return start_stream(
            reduce(DataFrame.union, streams), self._root, self._step, every
        )

    def _step(self, batch: Batch) -> None:
        group_keys = ["topic", "hour_start"]
        fingerprinted_df = with_fingerprints(parse_payloads(batch.rows, {}))
        distinct_df = (
            fingerprinted_df.withColumn("hour_start", expr(SENT_HOUR))
            .groupBy(*group_keys, "hour_no", "fingerprint")
            .agg(count("*").alias("n"), expr("count_if(NOT is_object) AS malformed"))
        )
        with cached(distinct_df), cached(
            self._seen.unseen(batch, distinct_df)
        ) as unseen_df:
            count_dfs = [
                self.table.read(batch.spark, batch.number),
                distinct_df.selectExpr(*group_keys, "n", "malformed", "n"),
                unseen_df.selectExpr(*group_keys, "0", "0", "-1"),
            ]
            sum_exprs = [
                F.sum(name).alias(name)
                for name in ("n_messages", "n_malformed", "n_retries")
            ]
            self.table.save(
                reduce(DataFrame.union, count_dfs).groupBy(*group_keys).agg(*sum_exprs),
                batch.number,
            )
            self._seen.add(batch, unseen_df)
