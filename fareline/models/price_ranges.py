"""Price prediction intervals with a target coverage of 90%.

Uses split conformal prediction: the regression is fitted on a training set, and its residuals on a
calibration set determine each class's margin. New fares from the same distribution fall within
their interval with at least the target probability, regardless of the regression's accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from fareline.functions.names import to_aliased_columns
from fareline.models.price_model import fit_regression
from fareline.operators.cleaning import filter_valid_fares
from fareline.operators.features import FeatureEncoder
from fareline.operators.lookup import Lookup
from fareline.operators.running import compute_sorted_running_sums
from fareline.operators.splits import with_bucket
from fareline.schema import INDEXED_COLUMNS
from fareline.sources.tables import overwrite_table
from fareline.workspace import materialize_with_aggregates

COVERED_PERCENT = 90

# Hash bucket predicates for the training, calibration and test sets.
_TRAINING = "bucket < 50"
_CALIBRATION = "bucket BETWEEN 50 AND 74"
_TEST = "bucket > 74"

# Use the class index as the join key because, unlike the raw class, it is never null.
_CLASS_COLUMN = INDEXED_COLUMNS["class"]


def predict_price_ranges(
    fares_df: DataFrame, coverage_pct: int = COVERED_PERCENT
) -> DataFrame:
    """Return the test fares with their prediction, class margin and ``is_covered`` flag.

    The margin is null for a class with too few calibration rows to guarantee ``coverage_pct``.
    """
    valid_df = filter_valid_fares(fares_df)
    encoder = FeatureEncoder.fit(valid_df)
    encoded_df = encoder.transform(with_bucket(valid_df))
    regression = fit_regression(encoded_df.filter(_TRAINING), encoder, "price")
    predictions_df = regression.predict(encoded_df).withColumn(
        "error", expr("abs(price - prediction)")
    )
    predictions_df = predictions_df.filter(lit(regression.n > 0))
    margins = Lookup.of(
        _calibrate_margins(predictions_df.filter(_CALIBRATION), coverage_pct),
        [_CLASS_COLUMN],
    )
    return margins.attach(predictions_df.filter(_TEST)).selectExpr(
        *("row_index", "class", "price", "prediction"),
        "coalesce(n_calibration, 0) AS n_calibration",
        "margin",
        "error <= margin AS is_covered",
    )


def _calibrate_margins(calibration_df: DataFrame, coverage_pct: int) -> DataFrame:
    """Compute the exact conformal error quantile per class without moving a class to one task."""
    counts_df, stats = materialize_with_aggregates(
        calibration_df.groupBy(_CLASS_COLUMN, "error").agg(count("*").alias("n")),
        {"rows": "count(*)"},
    )
    class_sizes = Lookup.of(
        counts_df.groupBy(_CLASS_COLUMN).agg(F.sum("n").alias("n_calibration")),
        [_CLASS_COLUMN],
    )
    cumulative_df = compute_sorted_running_sums(
        counts_df, ["error"], ["n"], [_CLASS_COLUMN], stats["rows"]
    )
    margin_expr = (
        f"min(IF(100 * n >= {coverage_pct} * (n_calibration + 1), error, NULL))"
    )
    return (
        class_sizes.attach(cumulative_df)
        .groupBy(_CLASS_COLUMN, "n_calibration")
        .agg(*to_aliased_columns({"margin": margin_expr}))
    )


def write_price_ranges(fares_df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write prediction intervals to ``ranges`` and per-class empirical coverage to ``coverage``."""
    ranges_df = overwrite_table(predict_price_ranges(fares_df), f"{root}/ranges")
    agg_exprs = {
        "n_test": "count(*)",
        "margin": "max(margin)",
        "share": "avg(int(is_covered))",
    }
    return ranges_df, overwrite_table(
        ranges_df.groupBy("class").agg(*to_aliased_columns(agg_exprs)),
        f"{root}/coverage",
    )
