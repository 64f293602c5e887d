"""Streaming price predictions for live offers, using a batch-trained model."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareline.models.price_model import PriceModel
from fareline.operators.errors import SQUARED_ERROR
from fareline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from fareline.sources import messages
from fareline.sources.topics import Topic
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import repartition_if_needed


def start_scoring(
    spark: SparkSession,
    model_path: str,
    raw_topic: Topic,
    results_topic: Topic,
    state_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each offer with a duration and days left using a fixed model and publish the result."""
    model = PriceModel.load(spark, model_path)

    def score_batch(batch: Batch) -> None:
        offers_df = messages.extract_offers(
            repartition_if_needed(batch.rows), (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
        )
        predictions_df = model.predict(
            offers_df.withColumnRenamed("price", "true_value"), "predicted_value"
        )
        scored_df = predictions_df.selectExpr("*", f"{SQUARED_ERROR} AS sq_error")
        results_topic.publish(messages.result_messages(scored_df), batch.segment)

    return consume_in_order(spark, raw_topic, state_dir, score_batch, every)
