"""Quarantine invalid messages in a dead-letter table so that they do not stop the stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.csv_fields import is_blank
from fareline.functions.json_fields import parse_payloads
from fareline.operators.running import Span
from fareline.sources.messages import all_present_expr
from fareline.sources.tables import AppendTable
from fareline.sources.topics import Topic
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import (
    alongside,
    cached,
    compute_aggregates,
    repartition_if_needed,
)


class AcceptedBatch(NamedTuple):
    """The valid messages in a micro-batch, with their count and offset range."""

    rows: DataFrame
    n: int
    span: Span


class Quarantine:
    """A table of rejected messages. ``reason`` is ``empty``, ``malformed`` or ``incomplete``."""

    def __init__(self, path: str) -> None:
        self._table = AppendTable(
            path,
            "topic string, msg_offset bigint, msg_key string, payload string, reason string",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all quarantined messages."""
        return self._table.read(spark)

    @contextmanager
    def screen(
        self,
        batch: Batch,
        topic_name: str,
        parsed_df: DataFrame,
        required_fields: Sequence[str] = (),
        keep_payloads: bool = False,
    ) -> Iterator[AcceptedBatch]:
        """Yield the parsed messages that are JSON objects with all required fields.

        Messages are parsed once and cached for the duration of the ``with`` block. Rejected
        messages are written to the quarantine table concurrently.
        """
        reason_expr = f"""CASE
            WHEN {all_present_expr(required_fields)} THEN NULL
            WHEN is_object THEN 'incomplete'
            WHEN {is_blank("payload")} THEN 'empty'
            ELSE 'malformed' END"""
        classified_df = parsed_df.withColumn("reason", expr(reason_expr)).drop(
            "is_object"
        )
        if not keep_payloads:
            classified_df = classified_df.withColumn(
                "payload", expr("nvl2(reason, payload, NULL)")
            )
        with cached(classified_df):
            stats = compute_aggregates(
                classified_df,
                {
                    **Span.figures("nvl2(reason, NULL, msg_offset)"),
                    "accepted": "count_if(reason IS NULL)",
                    "rejected": "count(reason)",
                },
            )

            def write_rejected() -> None:
                if stats["rejected"]:
                    rejected_df = classified_df.filter("reason IS NOT NULL").withColumn(
                        "topic", lit(topic_name)
                    )
                    self._table.append(rejected_df, batch.segment)

            with alongside(batch.spark, write_rejected):
                offset_bounds = Span(stats["first"], stats["last"])
                yield AcceptedBatch(
                    classified_df.filter("reason IS NULL"),
                    stats["accepted"],
                    offset_bounds,
                )


def start_validation_stream(
    spark: SparkSession,
    source: Topic,
    topic_name: str,
    sink: Topic,
    quarantine: Quarantine,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Forward JSON objects unchanged to ``sink`` and quarantine the rest under ``topic_name``."""

    def process_batch(batch: Batch) -> None:
        parsed_df = parse_payloads(repartition_if_needed(batch.rows), {})
        with quarantine.screen(
            batch, topic_name, parsed_df, keep_payloads=True
        ) as accepted:
            sink.publish(accepted.rows, batch.segment)

    return consume_in_order(spark, source, state_dir, process_batch, every)
