"""Helpers for starting streaming queries and persisting state between micro-batches.

Spark replays an interrupted micro-batch with the same batch ID and input. Every job here stays
idempotent in the same way: a batch reads only the state of earlier batches, and its output is
named after the batch and committed at most once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareline.sources import files
from fareline.sources.tables import VersionStore
from fareline.sources.topics import StartPosition, Topic


@dataclass(frozen=True)
class Batch:
    """A micro-batch or sub-batch. ``segment`` identifies its appended output across all streams."""

    rows: DataFrame
    number: int
    segment: str

    @property
    def spark(self) -> SparkSession:
        """The stream's Spark session."""
        return self.rows.sparkSession


def build_stream_writer(
    stream_df: DataFrame, state_dir: str, every: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under ``state_dir``.

    If ``every`` is a trigger interval, such as ``"10 seconds"``, the query runs until stopped.
    Otherwise it processes the available data and terminates; a restart resumes from the checkpoint.
    """
    writer = stream_df.writeStream.option("checkpointLocation", f"{state_dir}/progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_stream(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on every micro-batch."""

    def handle_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(Batch(batch_df, batch_id, f"{query_id}-{batch_id:012d}"))

    return (
        build_stream_writer(stream_df, state_dir, every)
        .outputMode(mode)
        .foreachBatch(handle_micro_batch)
        .start()
    )


def consume_in_order(
    spark: SparkSession,
    topic: Topic,
    state_dir: str,
    process_batch: Callable[[Batch], None],
    every: str | None = None,
    start_from: StartPosition = "earliest",
) -> StreamingQuery:
    """Consume a topic in offset order, calling ``process_batch`` on sub-batches of bounded size.

    The plan for splitting a micro-batch is saved before its first sub-batch runs, and progress is
    recorded after each. On recovery, only the interrupted sub-batch is replayed, with the same
    batch number and rows.
    """
    plan_store = BatchStateStore(f"{state_dir}/plans")
    progress_store = BatchStateStore(f"{state_dir}/finished")

    def process_sub_batches(micro_batch: Batch) -> None:
        plan = plan_store.latest(micro_batch.spark, micro_batch.number + 1)
        if plan is None or plan["batch"] < micro_batch.number:
            plan = {
                "batch": micro_batch.number,
                "first": (
                    plan["first"] + len(plan["steps"]) if plan else micro_batch.number
                ),
                "steps": topic.plan_steps(micro_batch.rows, plan and plan["steps"][-1]),
            }
            plan_store.save(micro_batch, plan)
        resume_at = progress_store.latest(micro_batch.spark) or 0
        for step_index, step in enumerate(plan["steps"]):
            if plan["first"] + step_index >= resume_at:
                step_df = topic.step_messages(micro_batch.rows, step)
                batch = Batch(
                    step_df,
                    plan["first"] + step_index,
                    f"{micro_batch.segment}-{step_index:06d}",
                )
                process_batch(batch)
                if step_index + 1 < len(plan["steps"]):
                    progress_store.save(batch, batch.number + 1)

    stream_df = topic.subscribe(spark, state_dir, start_from, in_order=True)
    return start_stream(stream_df, state_dir, process_sub_batches, every)


def await_queries(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


class BatchStateStore:
    """Versioned store for a small, fixed-size JSON value passed between micro-batches."""

    def __init__(self, state_dir: str) -> None:
        self._versions = VersionStore(state_dir)

    def before(self, batch: Batch) -> Any:
        """Return the latest state saved before ``batch``, or None."""
        return self.latest(batch.spark, batch.number)

    def latest(self, spark: SparkSession, before: int | None = None) -> Any:
        """Return the most recently saved state, or None."""
        path = self._versions.latest(spark, before)
        return None if path is None else files.read_json(spark, path)

    def save(self, batch: Batch, state: Any) -> None:
        """Save the state as of the end of ``batch``."""
        path = self._versions.path(batch.number)
        self._versions.add(files.write_json_if_absent(batch.spark, path, state))
