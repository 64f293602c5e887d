"""Topics of keyed JSON messages, backed by Kafka or by a folder.

Both backends return ``msg_offset``, ``msg_key``, ``payload`` and ``sent_at``. Offsets are unique
and define the arrival order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareline.operators.running import Span, compute_range_boundaries
from fareline.schema import MESSAGE_SCHEMA
from fareline.sources import files, folders
from fareline.sources.tables import AppendTable
from fareline.workspace import compute_aggregates, partition_count

StartPosition = Literal["earliest", "latest"]

# The streaming application's topics, in pipeline order.
RAW_TOPIC = "raw_data"
ENCODED_TOPIC = "processing"
RESULT_TOPIC = "model_results"
METRIC_TOPIC = "metrics"

# Each step of an ordered consumer covers about this many input splits per core, which bounds both
# the cached data and the work reprocessed after a failure.
STEP_SPLITS_PER_CORE = 4


class Topic(Protocol):
    """The topic interface used by the streaming jobs."""

    def subscribe(
        self,
        spark: SparkSession,
        state_dir: str,
        start_from: StartPosition = "earliest",
        in_order: bool = False,
    ) -> DataFrame:
        """Return a message stream. ``start_from`` applies only to a consumer's first run.

        Micro-batches are bounded in size, but their offset ranges may overlap. With ``in_order``,
        use ``plan_steps`` instead to split them into bounded steps with increasing offsets.
        """

    def plan_steps(self, batch_df: DataFrame, previous_step: Any) -> list[Any]:
        """Split a micro-batch into JSON-serializable steps that follow ``previous_step``."""

    def step_messages(self, batch_df: DataFrame, step: Any) -> DataFrame:
        """Return a planned step's messages. Their offsets exceed those of all earlier steps."""

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish messages. Their offsets must exceed all previously published offsets."""

    def last_offset(self, spark: SparkSession) -> int | None:
        """Return the offset that new messages must exceed, if any."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""


class FolderTopic:
    """A topic backed by a folder of Parquet segments.

    Segment writes are atomic, and idempotent if named, so publishing is exactly-once. Offsets are
    interleaved across a segment's files, so an ordered consumer reads all available segments and
    splits a large backlog into offset ranges.
    """

    def __init__(self, path: str) -> None:
        self._table = AppendTable(path, MESSAGE_SCHEMA)

    def subscribe(
        self,
        spark: SparkSession,
        state_dir: str,
        start_from: StartPosition = "earliest",
        in_order: bool = False,
    ) -> DataFrame:
        """Return a message stream. With ``in_order``, micro-batches contain whole segments."""
        if start_from not in ("earliest", "latest"):
            raise ValueError(
                f"start_from must be 'earliest' or 'latest', not {start_from!r}"
            )
        files.ensure_folder(spark, self._table.path)
        start_file = f"{state_dir}/start.json"
        if not files.exists(spark, start_file):
            last_skipped_offset = (
                self.last_offset(spark) if start_from == "latest" else None
            )
            files.write_json_if_absent(
                spark, start_file, {"after": last_skipped_offset}
            )
        start_after = files.read_json(spark, start_file)["after"]
        limit_options = {} if in_order else {"maxBytesPerTrigger": folders.BATCH_BYTES}
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            **folders.STREAM_OPTIONS, **limit_options
        )
        messages = reader.parquet(self._table.path)
        return (
            messages
            if start_after is None
            else messages.filter(f"msg_offset > {start_after}")
        )

    def plan_steps(
        self, batch_df: DataFrame, previous_step: Any
    ) -> list[list[int] | None]:
        """Return inclusive offset ranges of equal message count, or ``[None]`` for a single step."""
        num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
        num_steps = math.ceil(
            partition_count(batch_df) / (STEP_SPLITS_PER_CORE * num_cores)
        )
        if num_steps < 2:
            return [None]
        bounds = compute_aggregates(
            batch_df, {"first": "min(msg_offset)", "last": "max(msg_offset)"}
        )
        if bounds["first"] is None:
            return [None]
        split_points = compute_range_boundaries(
            self.step_messages(batch_df, list(bounds.values())), "msg_offset", num_steps
        )
        end_offsets = sorted({*split_points, bounds["last"]})
        return [
            [prev_end + 1, end]
            for prev_end, end in zip([bounds["first"] - 1, *end_offsets], end_offsets)
        ]

    def step_messages(self, batch_df: DataFrame, step: list[int] | None) -> DataFrame:
        """Return a step's messages, rereading ranges from the folder to allow row group pruning."""
        if step is None:
            return batch_df
        return self.read(batch_df.sparkSession).filter(col("msg_offset").between(*step))

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish messages. Their offsets must exceed all previously published offsets."""
        self._table.append(messages, segment)

    def last_offset(self, spark: SparkSession) -> int | None:
        """Return the maximum offset, or None if the topic is empty."""
        if self._table.is_empty(spark):
            return None
        return compute_aggregates(self.read(spark), {"last": "max(msg_offset)"})["last"]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return self._table.read(spark)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires Spark's Kafka connector on the classpath.

    Kafka orders messages only within a partition. An ordered consumer orders them by micro-batch
    first, then by interleaving the offsets of the ``partitions``. A backlog is processed in
    micro-batches of at most ``batch_messages``, each fetched by all cores regardless of the
    partition count. Spark's Kafka sink is at-least-once: a batch that is replayed after a failure
    publishes its messages again.
    """

    servers: str
    name: str
    partitions: int = 1
    batch_messages: int = 50_000_000

    def subscribe(
        self,
        spark: SparkSession,
        state_dir: str,
        start_from: StartPosition = "earliest",
        in_order: bool = False,
    ) -> DataFrame:
        """Return a message stream. An existing Spark checkpoint overrides ``start_from``."""
        reader = spark.readStream.format("kafka").options(**self.read_options(spark))
        records = reader.load(
            startingOffsets=start_from, maxOffsetsPerTrigger=self.batch_messages
        )
        return self.as_messages(records)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers as a batch DataFrame."""
        return self.as_messages(
            spark.read.format("kafka").load(**self.read_options(spark))
        )

    def read_options(self, spark: SparkSession) -> dict[str, str | int]:
        """Return the Kafka source options: brokers, topic and minimum read parallelism."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "minPartitions": spark.sparkContext.defaultParallelism,
        }

    def plan_steps(
        self, batch_df: DataFrame, previous_step: dict | None
    ) -> list[dict | None]:
        """Plan one step, shifted past the previous one since lagging partitions have low offsets."""
        if self.partitions == 1:
            return [None]
        bounds = Span.of(batch_df, "msg_offset")
        shift = max(previous_step["last"] + 1 - bounds.first, 0) if previous_step else 0
        return [{"shift": shift, "last": bounds.last + shift}]

    def step_messages(self, batch_df: DataFrame, step: dict | None) -> DataFrame:
        """Return the micro-batch with the planned offset shift applied."""
        shift = step["shift"] if step else 0
        return batch_df.withColumn("msg_offset", col("msg_offset") + shift)

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        error_expr = (
            f"raise_error('the topic has more than {self.partitions} partitions')"
        )
        partition_expr = (
            f"IF(`partition` < {self.partitions}, `partition`, {error_expr})"
        )
        return records.selectExpr(
            f"`offset` * {self.partitions} + {partition_expr} AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS payload",
            "convert_timezone('UTC', `timestamp`) AS sent_at",
        )

    def publish(self, messages: DataFrame, segment: str | None = None) -> None:
        """Publish keys and payloads in offset order per task. The brokers assign new offsets."""
        records = messages.sortWithinPartitions("msg_offset").select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.name).save()

    def last_offset(self, spark: SparkSession) -> int | None:
        """Return None, since the brokers assign offsets."""
        return None


def open_topic(address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[/partitions]`` or a folder path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, name, *partitions = address.removeprefix("kafka://").split("/")
    return KafkaTopic(servers, name, *map(int, partitions))
