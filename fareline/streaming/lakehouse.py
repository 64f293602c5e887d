"""Medallion lakehouse that ingests from the raw topic instead of from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.streaming import StreamingQuery

from fareline.operators import cleaning
from fareline.operators.features import FEATURE_VECTOR, FeatureEncoder
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    MESSAGE_SCHEMA,
    NUMERIC_COLUMNS,
    REQUIRED_FIELDS,
)
from fareline.sources import messages
from fareline.sources.tables import AppendTable, overwrite_table
from fareline.sources.topics import RAW_TOPIC, Topic
from fareline.streaming.quarantine import Quarantine
from fareline.streaming.retries import DeduplicationStore, with_fingerprints
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import alongside, repartition_if_needed

_SILVER_SCHEMA = ", ".join(
    [
        "msg_offset bigint, sent_at timestamp_ntz, row_index bigint",
        *(f"{name} string" for name in CATEGORICAL_COLUMNS),
        *(f"{name} double" for name in NUMERIC_COLUMNS),
        "fingerprint binary, hour_no bigint",
    ]
)


class TopicLakehouse:
    """Stores three layers and a quarantine table under ``root``, and state under ``state_dir``.

    Bronze holds every message unchanged. Silver holds the offers with all required fields,
    deduplicated across producer retries by keeping the first arrival. Gold depends on counts over
    all of silver, so it is rebuilt on demand rather than on every batch.
    """

    def __init__(self, root: str, state_dir: str | None = None) -> None:
        self._root = root
        self._state_dir = state_dir or f"{root}/state"
        self._seen = DeduplicationStore(f"{self._state_dir}/fingerprints")
        self.bronze = AppendTable(f"{root}/bronze", MESSAGE_SCHEMA)
        self.silver = AppendTable(f"{root}/silver", _SILVER_SCHEMA)
        self.quarantine = Quarantine(f"{root}/quarantine")

    def start(
        self, spark: SparkSession, raw: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Consume the raw topic from the earliest offset, appending to bronze and silver."""
        return consume_in_order(spark, raw, self._state_dir, self._step, every)

    def refresh_gold(self, spark: SparkSession) -> DataFrame:
        """Overwrite gold with features from the silver rows whose numeric fields are all valid."""
        offers_df = cleaning.filter_valid_numerics(self.silver.read(spark))
        encoded_df = FeatureEncoder.fit(offers_df).transform(offers_df)
        gold_df = encoded_df.selectExpr(
            "msg_offset", "price", f"{FEATURE_VECTOR} AS features"
        )
        return overwrite_table(gold_df, f"{self._root}/gold")

    def _step(self, batch: Batch) -> None:
        fingerprinted_df = with_fingerprints(
            repartition_if_needed(batch.rows).withColumn("topic", lit(RAW_TOPIC))
        )
        parsed_df = messages.parse_offers(fingerprinted_df)
        with (
            alongside(
                batch.spark, lambda: self.bronze.append(batch.rows, batch.segment)
            ),
            self.quarantine.screen(
                batch, RAW_TOPIC, parsed_df, REQUIRED_FIELDS
            ) as offers,
        ):
            # Spark keeps only the first row per fingerprint in each task before the shuffle.
            arrival_rank = row_number().over(
                Window.partitionBy("fingerprint").orderBy("msg_offset")
            )
            deduplicated_df = offers.rows.withColumn("arrival", arrival_rank).filter(
                "arrival = 1"
            )
            appended_df = self.silver.append(
                self._seen.unseen(batch, deduplicated_df), batch.segment
            )
            self._seen.add(batch, appended_df)
