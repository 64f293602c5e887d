"""Streaming ingestion of CSV files, raw offers and batch audit records into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.names import to_aliased_columns
from fareline.operators.cleaning import filter_required_fields
from fareline.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from fareline.sources import messages
from fareline.sources.folders import parse_csv_rows, stream_lines
from fareline.sources.tables import AppendTable
from fareline.sources.topics import StartPosition, Topic
from fareline.streaming.runner import Batch, start_stream, build_stream_writer
from fareline.workspace import create_local_df


class CsvIngest:
    """Appends each CSV file arriving in a directory to bronze and silver exactly once."""

    def __init__(self, root: str) -> None:
        self._root = root
        self.bronze = AppendTable(f"{root}/bronze", f"file_name string, {RAW_SCHEMA}")
        self.silver = AppendTable(f"{root}/silver", self.bronze.schema)

    def start(
        self, spark: SparkSession, input_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Watch ``input_dir`` for new files, which must be fully written before being moved in."""
        return start_stream(
            stream_lines(spark, input_dir), self._root, self._step, every
        )

    def _step(self, batch: Batch) -> None:
        bronze_df = self.bronze.append(parse_csv_rows(batch.rows), batch.segment)
        self.silver.append(filter_required_fields(bronze_df), batch.segment)


def start_offer_table(
    spark: SparkSession, raw: Topic, root: str, every: str | None = None
) -> StreamingQuery:
    """Append the raw topic's JSON objects as typed rows to the Parquet table ``<root>/offers``.

    Spark's file sink logs committed files, so readers see no duplicates after a failure.
    """
    offers_df = messages.extract_offers(raw.subscribe(spark, root))
    return (
        build_stream_writer(offers_df, root, every)
        .format("parquet")
        .start(f"{root}/offers")
    )


def read_offer_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the offers that ``start_offer_table`` has appended so far."""
    schema = messages.extract_offers(create_local_df(spark, [], MESSAGE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{root}/offers")


class BatchAuditConsumer:
    """Records the message count and offset range of each micro-batch it consumes."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._table = AppendTable(
            f"{root}/receipts", "n bigint, first bigint, last bigint"
        )

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        start_from: StartPosition,
        every: str | None = None,
    ) -> StreamingQuery:
        """Consume the topic. A checkpoint from a previous run overrides ``start_from``."""
        stream_df = topic.subscribe(spark, self._root, start_from)
        return start_stream(stream_df, self._root, self._step, every)

    def _step(self, batch: Batch) -> None:
        agg_exprs = {
            "n": "count(*)",
            "first": "min(msg_offset)",
            "last": "max(msg_offset)",
        }
        self._table.append(
            batch.rows.agg(*to_aliased_columns(agg_exprs)), batch.segment
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the message count and the min and max offsets across all runs."""
        agg_exprs = {
            "n_messages": "coalesce(sum(n), 0)",
            "first_offset": "min(first)",
            "last_offset": "max(last)",
        }
        return self._table.read(spark).agg(*to_aliased_columns(agg_exprs))
