"""Holdout evaluation and cross-validation of the price regression.

An evaluation scans the fares twice, however many models it compares: once to count categories and
once to compute the moments from which all models and their squared errors are derived. Only
absolute errors require another pass over the test set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareline.functions.numbers import error_metric_exprs, literal
from fareline.models.moments import Moments
from fareline.models.price_model import FEATURES
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.dictionary import aggregate_by_category
from fareline.operators.features import FeatureEncoder
from fareline.operators.profiles import compute_summaries
from fareline.operators.splits import split_by_hash, with_fold
from fareline.schema import CATEGORICAL_COLUMNS, FEATURE_COLUMNS
from fareline.workspace import create_local_df, materialize_as_parquet

REG_PARAMS = (0.0, 0.001, 0.01, 0.1, 1.0)


class RegParamScore(NamedTuple):
    """Training and test MSE of the ridge regression for one regularisation parameter."""

    penalty: float
    train_mse: float
    test_mse: float


@dataclass(frozen=True)
class HoldoutSplit:
    """Valid fares, encoded and split deterministically into training and test sets."""

    encoder: FeatureEncoder
    rows: DataFrame
    targets: Sequence[str]

    @classmethod
    def of(
        cls, fares_df: DataFrame, targets: Sequence[str] = ("price",)
    ) -> HoldoutSplit:
        """Build a split for the given targets: ``price`` and/or its frequency rank, ``label``."""
        valid_df = filter_valid_fares(fares_df)
        with_label = "label" in targets
        encoder = FeatureEncoder.fit(valid_df, with_label)
        return cls(
            encoder, encoder.transform(split_by_hash(valid_df), with_label), targets
        )

    def stored(self, *extra_cols: str) -> HoldoutSplit:
        """Return a copy with the encoded fares materialised as Parquet, for multi-pass models.

        This avoids collecting and broadcasting the large dictionaries on every pass. Only
        ``is_train``, the features, the targets and ``extra_cols`` are retained.
        """
        selected_df = self.rows.select(
            *extra_cols, *FEATURES, *self.targets, "is_train"
        )
        return replace(self, rows=materialize_as_parquet(selected_df, "holdout"))

    @cached_property
    def training(self) -> Moments:
        """The moments of the training set."""
        return self._no_rows().including(self.train_rows)

    def _no_rows(self) -> Moments:
        return Moments.empty([*FEATURES, *self.targets], self.encoder.centre)

    @property
    def train_rows(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("is_train")

    @property
    def test_rows(self) -> DataFrame:
        """The test set."""
        return self.rows.filter("NOT is_train")

    def predictions(self, output_col: str = "prediction") -> DataFrame:
        """Fit on the training set and return the test set with predicted prices."""
        return self.training.fit(FEATURES, "price").predict(self.test_rows, output_col)

    def evaluate(self) -> DataFrame:
        """Return the training and test row counts and the test MSE and MAE for each target."""
        summaries = []
        for target in self.targets:
            metric_exprs = error_metric_exprs(
                target, self.training.fit(FEATURES, target).prediction
            )
            summaries.append(
                {
                    "target": f"'{target}'",
                    "n_train": f"{self.training.n}L",
                    "n_test": metric_exprs["n"],
                    "mse": metric_exprs["mse"],
                    "mae": metric_exprs["mae"],
                }
            )
        return compute_summaries(self.test_rows, summaries)

    def errors_by_category(self) -> DataFrame:
        """Return the test count, bias, MSE and MAE for each value of each categorical column."""
        predictions_df = self.predictions().filter("prediction IS NOT NULL")
        return aggregate_by_category(
            predictions_df,
            CATEGORICAL_COLUMNS,
            error_metric_exprs("price", "prediction"),
        )

    def ablation(self) -> DataFrame:
        """Return error metrics for the full model (``none``) and with each feature left out.

        The result is empty if the training or test set is empty.
        """
        if not self.training.n:
            schema = (
                "left_out string, train_mse double, test_mse double, test_mae double"
            )
            return create_local_df(self.rows.sparkSession, [], schema)
        full_mse = self.training.mean_squared_error(
            self.training.fit(FEATURES, "price"), "price"
        )
        summaries = []
        for name, excluded_col in {"none": None, **FEATURE_COLUMNS}.items():
            model = self.training.fit(
                [feature for feature in FEATURES if feature != excluded_col], "price"
            )
            # A reduced model's training MSE can fall below the full model's only through rounding.
            train_mse = max(self.training.mean_squared_error(model, "price"), full_mse)
            metric_exprs = error_metric_exprs("price", model.prediction)
            summaries.append(
                {
                    "left_out": f"'{name}'",
                    "train_mse": literal(train_mse),
                    "test_mse": metric_exprs["mse"],
                    "test_mae": metric_exprs["mae"],
                }
            )
        return compute_summaries(self.test_rows, summaries).filter(
            "test_mse IS NOT NULL"
        )

    def penalty_scores(
        self, penalties: Sequence[float] = REG_PARAMS
    ) -> list[RegParamScore]:
        """Score the ridge regression for each penalty; return no scores if either set is empty."""
        split_moments = (
            self._no_rows().per_group(self.rows, "is_train", [True, False]).values()
        )
        if not all(moments.n for moments in split_moments):
            return []
        train_moments, _ = split_moments
        models = {
            penalty: train_moments.fit(FEATURES, "price", penalty)
            for penalty in penalties
        }
        return [
            RegParamScore(
                penalty,
                *(
                    moments.mean_squared_error(model, "price")
                    for moments in split_moments
                ),
            )
            for penalty, model in models.items()
        ]


def cross_validate(fares_df: DataFrame, num_folds: int = 4) -> DataFrame:
    """Run k-fold cross-validation and return the row counts, MSE and MAE for each fold."""
    valid_df = filter_valid_fares(fares_df)
    encoder = FeatureEncoder.fit(valid_df)
    encoded_df = encoder.transform(with_fold(valid_df, num_folds))
    empty_moments = Moments.empty([*FEATURES, "price"], encoder.centre)
    fold_moments = empty_moments.per_group(encoded_df, "fold", range(num_folds))
    models = {
        fold: sum(
            (fold_moments[other] for other in fold_moments if other != fold),
            empty_moments,
        ).fit(FEATURES, "price")
        for fold in fold_moments
    }
    cases = " ".join(
        f"WHEN {fold} THEN {model.prediction}" for fold, model in models.items()
    )
    metric_exprs = error_metric_exprs("price", "prediction")
    metrics_df = (
        encoded_df.withColumn("prediction", expr(f"CASE fold {cases} END"))
        .groupBy("fold")
        .agg(
            expr(f"{metric_exprs['mse']} AS mse"), expr(f"{metric_exprs['mae']} AS mae")
        )
    )
    fold_sizes_df = create_local_df(
        fares_df.sparkSession,
        [(fold, models[fold].n, fold_moments[fold].n) for fold in fold_moments],
        "fold int, n_train bigint, n_test bigint",
    )
    return fold_sizes_df.join(metrics_df, "fold", "left")
