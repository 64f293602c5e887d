"""A fitted linear model that computes predictions with a plain SQL expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fareline.functions.numbers import literal
from fareline.workspace import create_local_df


@dataclass(frozen=True)
class LinearModel:
    """An intercept, one coefficient per feature column, and the training row count."""

    intercept: float
    coefficients: Mapping[str, float]
    n: int

    @property
    def prediction(self) -> str:
        """SQL expression for the prediction; evaluates to null if the training set was empty."""
        if not self.n:
            return "double(NULL)"
        terms = (
            f"{literal(weight)} * {column}"
            for column, weight in self.coefficients.items()
        )
        return "(" + " + ".join([literal(self.intercept), *terms]) + ")"

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a DataFrame that contains the model's feature columns."""
        return df.withColumn(output_col, expr(self.prediction))

    def table(self, spark: SparkSession, term_columns: Mapping[str, str]) -> DataFrame:
        """Return the coefficients as a DataFrame with columns ``term``, ``coefficient`` and ``n``.

        ``term_columns`` maps each term name to its feature column.
        """
        weights = {
            term: self.coefficients[column] for term, column in term_columns.items()
        }
        rows = [
            (*item, self.n) for item in {"intercept": self.intercept, **weights}.items()
        ]
        return create_local_df(
            spark, rows if self.n else [], "term string, coefficient double, n bigint"
        )
