"""Retrain the price model with new data and replace the saved model if the new one is better."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.numbers import error_metric_exprs
from fareline.models.price_model import PriceModel
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.splits import split_by_hash
from fareline.schema import FARE_COLUMNS
from fareline.workspace import (
    run_concurrently,
    materialize,
    compute_aggregates,
    create_local_df,
)


class ModelScore(NamedTuple):
    """A model's test metrics and the number of test rows with unseen categories."""

    n_train: int
    n_test: int
    n_with_unknown: int
    mse: float | None
    mae: float | None


@dataclass(frozen=True)
class RetrainingResult:
    """Scores of the saved and retrained models on the same held-out set of new fares."""

    saved: ModelScore
    retrained: ModelScore

    @property
    def is_improvement(self) -> bool:
        """Whether the retrained model has a lower MSE, or is the only model with an MSE."""
        if self.retrained.mse is None:
            return False
        return self.saved.mse is None or self.retrained.mse < self.saved.mse

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per model; ``is_kept`` marks the model in use after retraining."""
        rows = [
            ("saved", *self.saved, not self.is_improvement),
            ("retrained", *self.retrained, self.is_improvement),
        ]
        return create_local_df(
            spark,
            rows,
            "model string, n_train bigint, n_test bigint, n_with_unknown bigint,"
            " mse double, mae double, is_kept boolean",
        )


def retrain(
    model_path: str, fares: DataFrame, new_fares: DataFrame
) -> RetrainingResult:
    """Fit a new model and replace the saved one if the new model scores better on new fares.

    Category codes, scaling and coefficients are fitted on ``fares`` plus 75% of the typed
    ``new_fares``; both models are evaluated on the remaining 25%. The split hashes the row number,
    so duplicates cannot leak between train and test. Rows with a null row number go to training.
    """
    spark = fares.sparkSession
    saved_model = PriceModel.load(spark, model_path)
    split_df = materialize(split_by_hash(filter_valid_fares(new_fares)))
    train_df = split_df.filter("is_train IS NOT FALSE")
    test_df = split_df.filter("NOT is_train")
    retrained_model, saved_score = run_concurrently(
        spark,
        lambda: PriceModel.fit(
            fares.select(*FARE_COLUMNS).union(train_df.select(*FARE_COLUMNS))
        ),
        lambda: _evaluate_model(saved_model, test_df),
    )
    result = RetrainingResult(saved_score, _evaluate_model(retrained_model, test_df))
    if result.is_improvement:
        retrained_model.save(model_path)
    return result


def _evaluate_model(model: PriceModel, test_df: DataFrame) -> ModelScore:
    metric_exprs = error_metric_exprs("price", "prediction")
    agg_exprs = {
        "n_test": metric_exprs["n"],
        "n_with_unknown": f"count_if({model.encoder.unknown_count} > 0)",
        "mse": metric_exprs["mse"],
        "mae": metric_exprs["mae"],
    }
    return ModelScore(
        model.regression.n, **compute_aggregates(model.predict(test_df), agg_exprs)
    )
