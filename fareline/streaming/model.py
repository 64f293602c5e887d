"""Online price regression, trained on all messages received so far using fixed-size state."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fareline.models.linear import LinearModel
from fareline.models.moments import Moments
from fareline.models.online import refit_at_every_row, init_moments
from fareline.operators.errors import SQUARED_ERROR
from fareline.schema import CODE_COLUMNS, NUMERIC_FEATURES
from fareline.sources import messages
from fareline.sources.tables import AppendTable
from fareline.sources.topics import ENCODED_TOPIC, Topic
from fareline.streaming.quarantine import AcceptedBatch, Quarantine
from fareline.streaming.runner import Batch, BatchStateStore, consume_in_order
from fareline.workspace import run_concurrently, repartition_if_needed

# Maps each feature's field name to its column. ALL_FIELDS prepends the row number to those columns.
FEATURE_FIELD_MAP = {**CODE_COLUMNS, **{name: name for name in NUMERIC_FEATURES}}
OFFER_FEATURES = tuple(FEATURE_FIELD_MAP.values())
ALL_FIELDS = ("row_number", *OFFER_FEATURES)

Mode = Literal["in_sample", "predict_first", "per_batch", "learn_only"]
MODES = get_args(Mode)

PREDICTION_SCHEMA = (
    "msg_offset bigint, airline string, true_value double, predicted_value double, sq_error double,"
    " n_fitted bigint, fit_through bigint"
)


class OnlineModel:
    """Online regression that stores its moments, predictions and quarantine under ``state_dir``.

    ``mode`` selects the training data used to predict each message's price:

    * ``in_sample``: all messages up to and including it;
    * ``predict_first``: all earlier messages, once they are enough to determine the coefficients;
    * ``per_batch``: all messages up to ``fit_through``, the end of its micro-batch;
    * ``learn_only``: the model is updated but makes no predictions.

    ``warmup`` holds encoded offers that the model trains on once, before the first message.
    """

    def __init__(
        self,
        state_dir: str,
        features: Sequence[str] = OFFER_FEATURES,
        mode: Mode = "in_sample",
        warmup: DataFrame | None = None,
    ) -> None:
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        self._state_dir = state_dir
        self._features = tuple(features)
        self._terms = (*features, "price")
        self._mode = mode
        self._warmup = warmup
        self._sums = BatchStateStore(f"{state_dir}/sums")
        self.predictions = AppendTable(f"{state_dir}/predictions", PREDICTION_SCHEMA)
        self.quarantine = Quarantine(f"{state_dir}/quarantine")

    def start(
        self,
        spark: SparkSession,
        encoded: Topic,
        results: Topic | None = None,
        metrics: Topic | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Train on every complete envelope from the earliest offset and publish the predictions."""

        def process_batch(batch: Batch) -> None:
            parsed_df = messages.parse_encoded_offers(repartition_if_needed(batch.rows))
            required_fields = list(messages.ENCODED_FIELDS)
            with self.quarantine.screen(
                batch, ENCODED_TOPIC, parsed_df, required_fields
            ) as offers:
                if offers.n:
                    predictions_df = self.process(batch, offers)
                    publish_predictions(batch, predictions_df, results, metrics)

        return consume_in_order(spark, encoded, self._state_dir, process_batch, every)

    def regression(self, spark: SparkSession) -> LinearModel:
        """Return the model fitted on all messages processed so far."""
        state = self._sums.latest(spark)
        moments = Moments.from_json(state) if state else Moments.empty(self._terms)
        return moments.fit(self._features, "price")

    def process(self, batch: Batch, accepted: AcceptedBatch) -> DataFrame | None:
        """Train on a batch's complete, cached offers and return the stored predictions, if any."""
        offers_df = accepted.rows.select("msg_offset", "airline", *self._terms)
        previous_moments = self._moments_before(batch, offers_df)

        def update_moments() -> Moments:
            updated_moments = previous_moments.including(offers_df)
            self._sums.save(batch, updated_moments.to_json())
            return updated_moments

        if self._mode == "learn_only":
            update_moments()
            return None
        if self._mode == "per_batch":
            model = update_moments().fit(self._features, "price")
            with_count_df = offers_df.withColumn("n_fitted", lit(model.n))
            fitted_df = model.predict(with_count_df, "fitted")
            return self._store(batch, fitted_df, str(accepted.span.last))
        predict_first = self._mode == "predict_first"
        fitted_df = refit_at_every_row(
            offers_df, "msg_offset", accepted.n, previous_moments, predict_first
        )
        fit_through_expr = "NULL" if predict_first else "msg_offset"
        return run_concurrently(
            batch.spark,
            lambda: self._store(batch, fitted_df, fit_through_expr),
            update_moments,
        )[0]

    def _moments_before(self, batch: Batch, offers_df: DataFrame) -> Moments:
        state = self._sums.before(batch)
        if state:
            if tuple(state["terms"]) != self._terms:
                raise ValueError(f"{self._state_dir} holds a model of {state['terms']}")
            return Moments.from_json(state)
        initial_moments = init_moments(offers_df, "msg_offset", self._terms)
        if self._warmup is None:
            return initial_moments
        column_mapping = {**CODE_COLUMNS, "row_index": "row_number"}
        return initial_moments.including(
            self._warmup.withColumnsRenamed(column_mapping)
        )

    def _store(
        self, batch: Batch, fitted_df: DataFrame, fit_through_expr: str
    ) -> DataFrame:
        renamed_df = fitted_df.withColumnsRenamed(
            {"price": "true_value", "fitted": "predicted_value"}
        )
        predictions_df = renamed_df.selectExpr(
            "*", f"{SQUARED_ERROR} AS sq_error", f"{fit_through_expr} AS fit_through"
        )
        return self.predictions.append(predictions_df, batch.segment)


def publish_predictions(
    batch: Batch,
    predictions_df: DataFrame | None,
    results: Topic | None,
    metrics: Topic | None,
) -> None:
    """Publish a batch's predictions to the result topic and their errors to the metric topic."""
    if predictions_df is None or not (results or metrics):
        return
    non_null_df = predictions_df.filter("predicted_value IS NOT NULL")
    run_concurrently(
        batch.spark,
        lambda: results
        and results.publish(messages.result_messages(non_null_df), batch.segment),
        lambda: metrics
        and metrics.publish(messages.metric_messages(non_null_df), batch.segment),
    )
