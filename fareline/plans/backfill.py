"""Backfill the streaming application's predictions from stored fares in batch mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.models.online import refit_at_every_row, init_moments
from fareline.operators import cleaning
from fareline.operators.dictionary import build_first_seen_dictionary
from fareline.operators.errors import SQUARED_ERROR
from fareline.schema import CATEGORICAL_COLUMNS, CODE_COLUMNS, NUMERIC_COLUMNS
from fareline.workspace import materialize_with_aggregates


def backfill_predictions(fares: DataFrame) -> DataFrame:
    """Encode fares in row number order and predict each price with an expanding-window fit.

    As in the streaming job, all fares contribute to the category codes, only complete rows are
    fitted, and the row number is a feature.
    """
    model_cols = ("row_index", *CODE_COLUMNS.values(), *NUMERIC_COLUMNS)
    valid_df = cleaning.filter_valid_numerics(
        cleaning.drop_nulls(fares, CATEGORICAL_COLUMNS)
    )
    encoded_df = build_first_seen_dictionary(
        fares, CATEGORICAL_COLUMNS, "row_index"
    ).encode(valid_df, CODE_COLUMNS)
    train_df, stats = materialize_with_aggregates(
        encoded_df.select("airline", *model_cols), {"n": "count(*)"}
    )
    initial_moments = init_moments(train_df, "row_index", model_cols)
    predictions_df = refit_at_every_row(
        train_df, "row_index", stats["n"], initial_moments
    )
    return predictions_df.selectExpr(
        "row_index",
        "airline",
        "double(price) AS true_value",
        "fitted AS predicted_value",
    ).selectExpr("*", f"{SQUARED_ERROR} AS sq_error")
