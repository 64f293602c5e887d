"""Medallion pipeline: load CSV files into bronze, silver and gold, then train the price model.

Bronze holds the raw text, silver the rows with all required fields, and gold the encoded and scaled
features used for training. Each layer is built from the previous stored layer and overwrites its
table, so rerunning after an interruption at any point produces the same tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareline.functions.numbers import error_metric_exprs
from fareline.models.price_model import FEATURES, PriceModel, fit_regression
from fareline.operators import cleaning
from fareline.operators.features import FEATURE_VECTOR, FeatureEncoder
from fareline.operators.splits import FILE_ROW_POSITION, split_at_random
from fareline.schema import RAW_COLUMNS
from fareline.sources import files
from fareline.sources.experiments import ExperimentStore, generate_run_id
from fareline.sources.folders import read_csv_files
from fareline.sources.tables import overwrite_table
from fareline.workspace import run_concurrently, compute_aggregates

EXPERIMENT = "Price_prediction"

# Bronze is written as evenly sized files, each holding about this much raw input.
BRONZE_FILE_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class Lakehouse:
    """Medallion layers under one root path. ``table_format`` may be ``delta`` if installed."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    def read(self, layer: str) -> DataFrame:
        """Read ``bronze``, ``silver``, ``gold`` or ``set_aside`` (rows rejected from gold)."""
        return self.spark.read.format(self.table_format).load(f"{self.root}/{layer}")

    def _overwrite(self, layer: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{self.root}/{layer}", self.table_format)

    def load_bronze(self, input_dir: str) -> DataFrame:
        """Ingest a directory of CSV files, untyped and unfiltered, into evenly sized files."""
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(files.size_in_bytes(self.spark, input_dir) / BRONZE_FILE_BYTES),
        )
        raw_df = read_csv_files(self.spark, input_dir).select(*RAW_COLUMNS)
        return self._overwrite("bronze", raw_df.repartition(n_partitions))

    def refine_silver(self, bronze_df: DataFrame | None = None) -> DataFrame:
        """Write the bronze rows that have all required fields to silver."""
        bronze_df = self.read("bronze") if bronze_df is None else bronze_df
        return self._overwrite("silver", cleaning.filter_required_fields(bronze_df))

    def refine_gold(
        self, silver_df: DataFrame | None = None
    ) -> tuple[DataFrame, FeatureEncoder]:
        """Encode silver into gold, quarantining rows with missing or invalid numeric values."""
        silver_df = self.read("silver") if silver_df is None else silver_df
        fares = cleaning.filter_valid_numerics(cleaning.cast_fares(silver_df))
        encoder, _ = run_concurrently(
            self.spark,
            lambda: FeatureEncoder.fit(fares, with_label=True),
            lambda: self._overwrite(
                "set_aside", cleaning.get_numeric_rejects(silver_df)
            ),
        )
        gold_df = encoder.transform(fares, with_label=True).selectExpr(
            "price", *FEATURES, f"{FEATURE_VECTOR} AS features", "label"
        )
        return self._overwrite("gold", gold_df), encoder

    def build(self, input_dir: str) -> tuple[DataFrame, FeatureEncoder]:
        """Write all three layers and return the stored gold table and its fitted encoder."""
        return self.refine_gold(self.refine_silver(self.load_bronze(input_dir)))


@dataclass(frozen=True)
class TrainingRun:
    """A recorded run: all gold rows with their split and prediction, and the test metrics."""

    run_id: str
    rows: DataFrame
    errors: dict[str, float | None]


def train_from_csv(
    lakehouse: Lakehouse,
    input_dir: str,
    store: ExperimentStore,
    seed: int | None = None,
) -> TrainingRun:
    """Build the layers, fit a price regression on 75% of gold, and record the model and metrics.

    ``mse`` and ``mae`` are measured against the price. ``label_mae`` compares the same predictions
    with the price's frequency rank, for dashboards that track that metric.
    """
    gold_df, encoder = lakehouse.build(input_dir)
    split_key = FILE_ROW_POSITION if lakehouse.table_format == "parquet" else None
    split_df = split_at_random(
        gold_df.select("price", *FEATURES, "label"), split_key, seed=seed
    )
    regression = fit_regression(split_df.filter("is_train"), encoder, "price")
    predictions_df = regression.predict(split_df)
    price_metric_exprs = error_metric_exprs("price", "prediction")
    metric_exprs = {
        "mse": price_metric_exprs["mse"],
        "mae": price_metric_exprs["mae"],
        "label_mae": error_metric_exprs("label", "prediction")["mae"],
    }
    run_id = generate_run_id()
    metrics, _ = run_concurrently(
        lakehouse.spark,
        lambda: compute_aggregates(predictions_df.filter("NOT is_train"), metric_exprs),
        lambda: PriceModel(encoder, regression).save(store.model_path(run_id)),
    )
    store.record_runs(
        EXPERIMENT, {run_id: {"MSE": metrics["mse"], "MAE": metrics["mae"]}}
    )
    return TrainingRun(run_id, predictions_df, metrics)
