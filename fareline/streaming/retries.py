"""Deduplicate producer retries, regardless of how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareline.sources import files
from fareline.streaming.runner import Batch

# A retry has the same topic, key, payload and timestamp as the original, so their hashes match.
# The key length and null-payload flag disambiguate nulls, empty strings and field boundaries.
_FINGERPRINT = """unhex(sha2(concat_ws(',',
    topic, string(sent_at), string(coalesce(octet_length(msg_key), -1)), string(payload IS NULL),
    msg_key, payload), 256))"""

_HOUR_NUMBER = "unix_date(date(sent_at)) * 24L + hour(sent_at)"

# Prune partitions for batches with up to this many distinct hours; otherwise scan the full table.
_MAX_PRUNING_HOURS = 1000


def with_fingerprints(messages_df: DataFrame) -> DataFrame:
    """Add ``fingerprint`` and ``hour_no`` columns. The input must have a ``topic`` column."""
    return messages_df.selectExpr(
        "*", f"{_FINGERPRINT} AS fingerprint", f"{_HOUR_NUMBER} AS hour_no"
    )


class DeduplicationStore:
    """Stores the fingerprint of every distinct message in a Parquet table partitioned by hour.

    A retry has the same timestamp as the original, so a batch lists and reads only the partitions
    for its own hours. A replayed batch ignores its previous writes, and duplicate fingerprints in
    the table are harmless.
    """

    def __init__(self, path: str) -> None:
        self._path = path

    def unseen(self, batch: Batch, df: DataFrame) -> DataFrame:
        """Return rows not seen in earlier batches. Expects cached rows with unique fingerprints."""
        partition_paths = self._folders(batch, df)
        if not partition_paths:
            return df
        reader = batch.spark.read.schema("fingerprint binary, batch_no bigint")
        stored_df = reader.option("recursiveFileLookup", "true").parquet(
            *partition_paths
        )
        return df.join(
            stored_df.filter(f"batch_no < {batch.number}"), "fingerprint", "left_anti"
        )

    def add(self, batch: Batch, df: DataFrame) -> None:
        """Append the fingerprints of a batch's new messages."""
        fingerprints_df = df.select(
            "fingerprint", expr(f"{batch.number}L AS batch_no"), "hour_no"
        )
        writer = fingerprints_df.hint("rebalance", "hour_no").write.partitionBy(
            "hour_no"
        )
        writer.mode("append").parquet(self._path)

    def _folders(self, batch: Batch, df: DataFrame) -> list[str]:
        if not files.exists(batch.spark, self._path):
            return []
        hours = df.select("hour_no").distinct().take(_MAX_PRUNING_HOURS + 1)
        if len(hours) > _MAX_PRUNING_HOURS:
            return [self._path]
        partition_paths = (f"{self._path}/hour_no={hour}" for (hour,) in hours)
        return [path for path in partition_paths if files.exists(batch.spark, path)]
