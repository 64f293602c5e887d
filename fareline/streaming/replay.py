"""Replay captured input through the streaming jobs.

The input is split into at least two batches and the job is stopped after each one, so each run
depends only on the state persisted by earlier runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.running import Span
from fareline.session import (
    is_local_session,
    get_local_mode_settings,
    temporary_defaults,
)
from fareline.sources import files
from fareline.sources.folders import restore_csv_files
from fareline.sources.topics import FolderTopic
from fareline.streaming.runner import await_queries
from fareline.workspace import (
    run_concurrently,
    compute_aggregates,
    new_folder,
    get_shared_dir,
    repartition_if_needed,
)

StreamStarter = Callable[[], StreamingQuery | Iterable[StreamingQuery]]

# Target number of messages per replay batch (and so per micro-batch) for large captures.
DELIVERY_MESSAGES = 1_000_000_000

# Number of file names to sample. Their median is the split point between the two file batches.
_FILE_NAME_SAMPLE_SIZE = 101

# On a local disk, write checkpoints with plain renames. Spark's default checkpoint file manager
# is no safer there, and spawns about ten processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Replay:
    """Captured messages, split into batches and staged for publishing to a new topic."""

    spark: SparkSession
    folder: str
    deliveries: int

    @classmethod
    def prepare(
        cls, capture_df: DataFrame, folder: str, split_bounds: Span | None = None
    ) -> Replay:
        """Partition captured messages into equal offset ranges and stage them in a single write.

        If ``split_bounds`` is given, create exactly two batches, split at the range's midpoint.
        """
        offset_bounds, num_batches = split_bounds, 2
        if offset_bounds is None:
            stats = compute_aggregates(
                capture_df, {**Span.figures("msg_offset"), "n": "count(*)"}
            )
            num_batches = max(
                num_batches, math.ceil(stats.pop("n") / DELIVERY_MESSAGES)
            )
            offset_bounds = Span(**stats)
        offsets_per_batch = (
            offset_bounds.last - offset_bounds.first
        ) // num_batches + 1
        clamped_offset = (
            f"least(greatest(msg_offset, {offset_bounds.first}), {offset_bounds.last})"
        )
        batch_number = expr(
            f"({clamped_offset} - ({offset_bounds.first})) div {offsets_per_batch}"
        )
        batched_df = repartition_if_needed(capture_df).withColumn(
            "delivery", batch_number
        )
        batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        return cls(capture_df.sparkSession, folder, num_batches)

    @property
    def topic(self) -> FolderTopic:
        """The topic that the batches are published to."""
        return FolderTopic(f"{self.folder}/topic")

    def deliver(self, number: int) -> None:
        """Publish the given staged batch, unless it is empty."""
        staging_dir = f"{self.folder}/waiting/delivery={number}"
        if files.exists(self.spark, staging_dir):
            files.move(self.spark, staging_dir, f"{self.folder}/topic/segment={number}")


def replay_messages(start_job: StreamStarter, *replays: Replay) -> None:
    """Publish one batch at a time to every topic, running the job to completion after each."""
    with _fast_local_startup(replays[0].spark):
        for batch_number in range(max(replay.deliveries for replay in replays)):
            for replay in replays:
                replay.deliver(batch_number)
            await_queries(start_job())


def split_into_two_batches(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines by file name: up to and including the approximate median, and after it."""
    file_names_df = lines.select("file_name").distinct().orderBy(xxhash64("file_name"))
    sample = sorted(
        row.file_name for row in file_names_df.limit(_FILE_NAME_SAMPLE_SIZE).collect()
    ) or [""]
    median_name = sample[(len(sample) - 1) // 2]
    return lines.filter(col("file_name") <= median_name), lines.filter(
        col("file_name") > median_name
    )


def replay_csv_files(
    start_job: StreamStarter, lines: DataFrame, input_dir: str
) -> None:
    """Restore files to ``input_dir`` in two batches, running the job to completion after each."""
    spark = lines.sparkSession
    restore_tasks = (
        partial(restore_csv_files, batch_df, new_folder(spark, "waiting"))
        for batch_df in split_into_two_batches(lines)
    )
    with _fast_local_startup(spark):
        for batch_number, staging_dir in enumerate(
            run_concurrently(spark, *restore_tasks)
        ):
            files.move(spark, staging_dir, f"{input_dir}/delivery-{batch_number}")
            await_queries(start_job())


def _fast_local_startup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings that speed up stream startup if Spark and storage are local."""
    if is_local_session(spark) and files.is_local(spark, get_shared_dir(spark)):
        return temporary_defaults(
            spark, _LOCAL_DISK_SETTINGS | get_local_mode_settings(spark)
        )
    return nullcontext()
