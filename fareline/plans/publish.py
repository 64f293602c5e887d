"""Producer job: sample fares with replacement and publish them as keyed JSON messages."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64

from fareline.operators.splits import draw_with_replacement, generate_seed
from fareline.sources.messages import build_offer_messages
from fareline.sources.topics import Topic
from fareline.workspace import is_underpartitioned, partition_count

PRODUCERS = 3

# Approximate maximum number of sampled rows sorted per task, at roughly 250 bytes each.
TASK_DRAWS = 500_000

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def publish_fares(
    fares: DataFrame,
    topic: Topic,
    expected: int | None = None,
    n_producers: int = PRODUCERS,
    seed: int | None = None,
) -> None:
    """Publish ``expected`` sampled fares on average (default: the input size) in random order.

    Each message is keyed by a random producer ID from 1 to ``n_producers``. Rows are randomly
    ordered within each partition and offsets are interleaved across partitions, so any offset range
    samples the whole table. A shuffle is only needed if the input partitions would leave cores idle
    or hold too many sampled rows.
    """
    spark = fares.sparkSession
    seed = generate_seed() if seed is None else seed
    sampled_df = draw_with_replacement(fares, expected, seed).withColumn(
        "_draw", xxhash64(lit(seed), monotonically_increasing_id())
    )
    n_partitions = partition_count(fares)
    min_partitions = math.ceil(
        (fares.count() if expected is None else expected) / TASK_DRAWS
    )
    if min_partitions > n_partitions or is_underpartitioned(fares):
        n_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        sampled_df = sampled_df.repartition(n_partitions, "_draw")
    else:
        # Cap the partition count, since executors added in the meantime would increase it.
        sampled_df = sampled_df.coalesce(n_partitions)
    last_offset = topic.last_offset(spark)
    start_offset = 0 if last_offset is None else last_offset + 1
    keyed_df = sampled_df.sortWithinPartitions("_draw").selectExpr(
        "*",
        f"{_ROW_INDEX_IN_PARTITION} * {n_partitions} + spark_partition_id() + {start_offset} AS msg_offset",
        f"string(pmod(xxhash64(_draw), {n_producers}) + 1) AS msg_key",
    )
    topic.publish(build_offer_messages(keyed_df))
