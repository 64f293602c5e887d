"""Streaming categorical encoder that assigns stable codes in order of first appearance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.plans.dictionaries import StoredDictionary
from fareline.schema import CATEGORICAL_COLUMNS, CODE_COLUMNS
from fareline.sources import messages
from fareline.sources.topics import RAW_TOPIC, StartPosition, Topic
from fareline.streaming.quarantine import AcceptedBatch, Quarantine
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import repartition_if_needed


class StreamingEncoder:
    """Encodes offers, storing a category dictionary and a quarantine table under ``state_dir``.

    Each batch persists its new categories before encoding, so a replayed batch finds them in the
    dictionary and produces the same codes.
    """

    def __init__(self, state_dir: str) -> None:
        self._state_dir = state_dir
        self.dictionary = StoredDictionary(f"{state_dir}/dictionary")
        self.quarantine = Quarantine(f"{state_dir}/quarantine")

    def start(
        self,
        spark: SparkSession,
        raw: Topic,
        encoded: Topic | None,
        start_from: StartPosition = "earliest",
        every: str | None = None,
    ) -> StreamingQuery:
        """Publish raw offers as envelopes, or only update the dictionary if ``encoded`` is None."""

        def update_dictionary(batch: Batch) -> None:
            with self._parsed(batch, CATEGORICAL_COLUMNS) as offers:
                self.dictionary.learn(offers.rows)

        def encode_and_publish(batch: Batch) -> None:
            with self.encoded(batch) as offers:
                encoded.publish(
                    messages.build_envelope_messages(offers.rows), batch.segment
                )

        process_batch = update_dictionary if encoded is None else encode_and_publish
        return consume_in_order(
            spark, raw, self._state_dir, process_batch, every, start_from
        )

    @contextmanager
    def encoded(
        self, batch: Batch, columns: Sequence[str] = tuple(messages.OFFER_FIELDS)
    ) -> Iterator[AcceptedBatch]:
        """Yield a batch's offers with category code columns added. Nulls get a null code."""
        with self._parsed(batch, columns) as offers:
            encoded_df = self.dictionary.learn(offers.rows).encode(
                offers.rows, CODE_COLUMNS
            )
            yield offers._replace(rows=encoded_df)

    def _parsed(
        self, batch: Batch, columns: Sequence[str]
    ) -> AbstractContextManager[AcceptedBatch]:
        parsed_df = messages.parse_offers(repartition_if_needed(batch.rows), columns)
        return self.quarantine.screen(batch, RAW_TOPIC, parsed_df)
