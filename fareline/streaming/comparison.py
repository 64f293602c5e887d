"""Compare the saved model with the online model on live offers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import error_metric_exprs
from fareline.models.price_model import PriceModel
from fareline.operators.cleaning import drop_nulls
from fareline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from fareline.sources.messages import SENT_HOUR
from fareline.sources.tables import SnapshotTable
from fareline.sources.topics import Topic
from fareline.streaming.encoder import StreamingEncoder
from fareline.streaming.model import OFFER_FEATURES, OnlineModel
from fareline.streaming.runner import Batch, consume_in_order
from fareline.workspace import cached

# MSE and MAE expressions by output column. Each prediction column is named after its model.
_ERROR_AGGREGATES = {
    f"{model}_{metric}": error_metric_exprs("price", model)[metric]
    for model in ("saved", "online")
    for metric in ("mse", "mae")
}


class ModelComparison:
    """Tracks both models' out-of-sample errors, aggregated by the hour of ``sent_at``.

    The online model scores each complete offer before training on it. An offer is included in
    either model's metrics only if the online model produced a prediction for it.
    """

    def __init__(self, root: str, model_path: str) -> None:
        self._root = root
        self._model_path = model_path
        self.encoder = StreamingEncoder(f"{root}/encoder")
        self.online = OnlineModel(f"{root}/online", mode="predict_first")
        metrics_ddl = ", ".join(f"{name} double" for name in _ERROR_AGGREGATES)
        self.table = SnapshotTable(
            f"{root}/hours", f"hour_start timestamp_ntz, n bigint, {metrics_ddl}"
        )

    def start(
        self, spark: SparkSession, raw_topic: Topic, every: str | None = None
    ) -> StreamingQuery:
        """Load the saved model and start consuming the raw topic from the earliest offset."""
        process_batch = partial(self._step, PriceModel.load(spark, self._model_path))
        return consume_in_order(spark, raw_topic, self._root, process_batch, every)

    def _step(self, saved_model: PriceModel, batch: Batch) -> None:
        with (
            self.encoder.encoded(
                batch, (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
            ) as offers,
            cached(drop_nulls(offers.rows, [*OFFER_FEATURES, "price"])) as valid_df,
        ):
            valid_batch = offers._replace(rows=valid_df, n=valid_df.count())
            if valid_batch.n:
                predictions = self.online.process(batch, valid_batch).filter(
                    "predicted_value IS NOT NULL"
                )
                saved_preds_df = saved_model.predict(valid_df, "saved").withColumn(
                    "hour_start", expr(SENT_HOUR)
                )
                online_preds_df = predictions.selectExpr(
                    "msg_offset", "predicted_value AS online"
                )
                self._add(batch, saved_preds_df.join(online_preds_df, "msg_offset"))

    def _add(self, batch: Batch, predictions: DataFrame) -> None:
        batch_metrics_df = predictions.groupBy("hour_start").agg(
            *to_aliased_columns({"n": "count(*)", **_ERROR_AGGREGATES})
        )
        combined_df = self.table.read(batch.spark, batch.number).union(batch_metrics_df)
        merge_exprs = {
            "n": "sum(n)",
            **{name: f"sum({name} * n) / sum(n)" for name in _ERROR_AGGREGATES},
        }
        self.table.save(
            combined_df.groupBy("hour_start").agg(*to_aliased_columns(merge_exprs)),
            batch.number,
        )
