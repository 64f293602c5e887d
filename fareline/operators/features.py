"""Fare features: eight categorical columns indexed by frequency and two scaled numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.names import to_column_map
from fareline.functions.numbers import finite_or_null
from fareline.operators.dictionary import (
    CategoryDictionary,
    Size,
    build_frequency_dictionary,
)
from fareline.operators.scaling import ScalerStats
from fareline.schema import (
    CODE_SCHEMA,
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    INDEXED_COLUMNS,
    NUMERIC_FEATURES,
    SCALED_COLUMNS,
)
from fareline.sources import files
from fareline.workspace import run_concurrently

MissingPolicy = Literal["keep", "skip", "error"]

FEATURE_VECTOR = f"array({', '.join(FEATURE_COLUMNS.values())})"


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted category dictionaries and scaler statistics for transforming any fare dataset."""

    dictionary: CategoryDictionary
    scales: ScalerStats

    @classmethod
    def fit(cls, fares_df: DataFrame, with_label: bool = False) -> FeatureEncoder:
        """Fit the category dictionary and the scaler concurrently, in one pass each.

        ``with_label`` also indexes the price by frequency.
        """
        columns = (
            (*CATEGORICAL_FEATURES, "price") if with_label else CATEGORICAL_FEATURES
        )
        return cls(
            *run_concurrently(
                fares_df.sparkSession,
                lambda: build_frequency_dictionary(fares_df, columns),
                lambda: ScalerStats.fit(fares_df, NUMERIC_FEATURES),
            )
        )

    def transform(self, fares_df: DataFrame, with_label: bool = False) -> DataFrame:
        """Add the ten feature columns and, optionally, the encoded price as ``label``.

        Null and unseen categories get their column's maximum code plus one.
        """
        output_cols = (
            {**INDEXED_COLUMNS, "price": "label"} if with_label else INDEXED_COLUMNS
        )
        encoded_df = self.dictionary.encode(fares_df, output_cols, as_feature=True)
        return self.scales.apply(encoded_df, SCALED_COLUMNS)

    @property
    def centre(self) -> dict[str, float]:
        """The means of the scaled columns, for centering them before summing their products."""
        return {
            name: self.scales.scaled_mean(column)
            for column, name in SCALED_COLUMNS.items()
        }

    @property
    def unknown_count(self) -> str:
        """A SQL expression that counts the null or unseen categories in a transformed row."""
        sizes = self.dictionary.sizes
        return " + ".join(
            f"int({name} = {sizes[c].values})" for c, name in INDEXED_COLUMNS.items()
        )

    def write(self, path: str) -> None:
        """Save the encoder to a new directory."""
        entries_df = self.dictionary.entries
        entries_df.write.parquet(f"{path}/dictionary")
        metadata = {"sizes": self.dictionary.sizes, "scales": self.scales.to_json()}
        files.write_json_if_absent(
            entries_df.sparkSession, f"{path}/encoder.json", metadata
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder saved by ``write``."""
        metadata = files.read_json(spark, f"{path}/encoder.json")
        entries_df = spark.read.schema(CODE_SCHEMA).parquet(f"{path}/dictionary")
        sizes = {column: Size(*size) for column, size in metadata["sizes"].items()}
        return cls(
            CategoryDictionary(entries_df, sizes), ScalerStats(**metadata["scales"])
        )


def assemble(
    df: DataFrame,
    columns: Sequence[str],
    missing: MissingPolicy = "error",
    output_col: str = "features",
) -> DataFrame:
    """Assemble columns into the array ``output_col``, counting non-finite values in ``n_missing``.

    Depending on ``missing``, rows with missing values are kept with NaN, skipped, or fail the job.
    ``pyspark.ml.functions.array_to_vector`` converts the array to an MLlib vector.
    """
    if missing not in ("keep", "skip", "error"):
        raise ValueError(f"missing must be 'keep', 'skip' or 'error', not {missing!r}")
    value_exprs = [f"double({finite_or_null(name)})" for name in columns]
    elements = ", ".join(f"coalesce({expr}, double('nan'))" for expr in value_exprs)
    missing_count = " + ".join(f"int({expr} IS NULL)" for expr in value_exprs)
    assembled_df = df.withColumns(
        to_column_map({output_col: f"array({elements})", "n_missing": missing_count})
    )
    if missing == "skip":
        return assembled_df.filter("n_missing = 0")
    if missing == "error":
        return assembled_df.filter(
            "assert_true(n_missing = 0, 'a feature is missing') IS NULL"
        )
    return assembled_df
