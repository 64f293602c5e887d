"""Queries that train, apply and evaluate price models on the fares table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fareline.functions.numbers import literal
from fareline.models import effects, small_fits, validation
from fareline.models.diagnostics import ESTIMATE_SCHEMA, estimate_coefficients
from fareline.models.least_absolute import fit_least_absolute
from fareline.models.moments import Moments, build_cross_product_table
from fareline.models.multiplicative import MultiplicativeModel
from fareline.models.price_model import PriceModel
from fareline.models.stages import fit_pipeline
from fareline.models.validation import HoldoutSplit
from fareline.operators import cleaning
from fareline.operators.dictionary import build_frequency_dictionary
from fareline.operators.running import Span
from fareline.operators.splits import split_by_hash
from fareline.operators.trends import fit_running_regression
from fareline.plans.backfill import backfill_predictions
from fareline.plans.retraining import retrain
from fareline.schema import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    INDEXED_COLUMNS,
    NUMERIC_FEATURES,
)
from fareline.sources.catalog import read_csv_lines, read_table
from fareline.sources.experiments import ExperimentStore, generate_run_id
from fareline.workspace import run_concurrently, new_folder, create_local_df

# Maps each feature to its column when numeric features are not scaled.
_UNSCALED_FEATURE_COLUMNS = {
    **INDEXED_COLUMNS,
    **{name: name for name in NUMERIC_FEATURES},
}


def _read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fares")


def _read_encoded_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_fares = cleaning.filter_valid_fares(_read_fares(spark, data_dir))
    dictionary = build_frequency_dictionary(valid_fares, CATEGORICAL_FEATURES)
    return dictionary.encode(valid_fares, INDEXED_COLUMNS, as_feature=True)


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit univariate regressions of price on duration and on days left, with error metrics.

    These are the baselines for the full ten-feature model.
    """
    return small_fits.fit_univariate_regressions(
        _read_fares(spark, data_dir), NUMERIC_FEATURES, "price"
    )


def linear_fit_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on all valid fares and return its coefficients.

    Duration and days left are scaled, so their coefficients give the price change per standard
    deviation.
    """
    return PriceModel.fit(_read_fares(spark, data_dir)).regression.table(
        spark, FEATURE_COLUMNS
    )


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return significance and collinearity diagnostics for the price model's coefficients.

    Features are unscaled. An absolute t value above about 2 suggests statistical significance.
    """
    moments = Moments.empty([*_UNSCALED_FEATURE_COLUMNS.values(), "price"]).including(
        _read_encoded_fares(spark, data_dir)
    )
    return create_local_df(
        spark,
        estimate_coefficients(moments, _UNSCALED_FEATURE_COLUMNS, "price"),
        ESTIMATE_SCHEMA,
    )


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the holdout set using a model fitted on the training set."""
    predictions = HoldoutSplit.of(_read_fares(spark, data_dir)).predictions()
    return predictions.select("row_index", "price", "prediction")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout error metrics for two targets: the price and its frequency rank.

    The split is deterministic, so results change only when the data or the code changes.
    """
    return HoldoutSplit.of(_read_fares(spark, data_dir), ("price", "label")).evaluate()


def holdout_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout error metrics for each value of each categorical feature.

    A positive ``bias`` means the model overpredicts prices for that airline, flight or city.
    """
    return HoldoutSplit.of(_read_fares(spark, data_dir)).errors_by_category()


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation and return the error metrics for each fold.

    Variation across folds shows how much of a difference between models may be due to the split.
    """
    return validation.cross_validate(_read_fares(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model without each feature in turn and return the error metrics."""
    return HoldoutSplit.of(_read_fares(spark, data_dir)).ablation()


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each ridge penalty, log one run per penalty and flag the best one."""
    scores = HoldoutSplit.of(_read_fares(spark, data_dir)).penalty_scores()
    runs = {
        generate_run_id(): {"penalty": score.penalty, "MSE": score.test_mse}
        for score in scores
    }
    ExperimentStore(spark, new_folder(spark, "tracking")).record_runs(
        "ridge_penalty_search", runs
    )
    best = min(scores, key=lambda score: (score.test_mse, score.penalty), default=None)
    rows = [(*score, score == best) for score in scores]
    return create_local_df(
        spark,
        rows,
        "penalty double, train_mse double, test_mse double, is_best boolean",
    )


def ols_sufficient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-product sums needed to solve or update the regression without the rows."""
    return build_cross_product_table(
        _read_encoded_fares(spark, data_dir),
        {**_UNSCALED_FEATURE_COLUMNS, "price": "price"},
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the price model, then score the incoming CSV lines with the reloaded model.

    ``n_unknown`` counts a line's null or unseen categories, which make its prediction less
    reliable.
    """
    model_path = new_folder(spark, "model")
    PriceModel.fit(_read_fares(spark, data_dir)).save(model_path)
    model = PriceModel.load(spark, model_path)
    raw_fares = cleaning.parse_csv_lines(read_csv_lines(spark, data_dir))
    return model.predict(cleaning.cast_fares(raw_fares, ["file_name"])).selectExpr(
        "file_name",
        "row_index",
        f"{model.encoder.unknown_count} AS n_unknown",
        "prediction",
    )


def retraining_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retraining on the incoming CSV data beats the existing model on new fares."""
    fares = _read_fares(spark, data_dir)
    model_path = new_folder(spark, "model")
    PriceModel.fit(fares).save(model_path)
    new_fares = cleaning.cast_fares(
        cleaning.parse_csv_lines(read_csv_lines(spark, data_dir))
    )
    return retrain(model_path, fares, new_fares).table(spark)


def running_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fare with an expanding-window regression of price on days left.

    The window is ordered by row index and includes the current row. The result shows how quickly
    an online fit converges.
    """
    fares = cleaning.drop_nulls(
        _read_fares(spark, data_dir).select("row_index", "days_left", "price")
    )
    predictions = fit_running_regression(
        fares, "row_index", "days_left", "price", Span.of(fares, "row_index")
    )
    return predictions.select("row_index", "n", "price", "prediction")


def per_record_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the online model's output for every complete fare in a single batch job."""
    return backfill_predictions(_read_fares(spark, data_dir))


def mllib_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a saved and reloaded MLlib pipeline.

    All stages, including encoding and scaling, are fitted on the training set only.
    """
    split_fares = split_by_hash(
        cleaning.filter_valid_fares(_read_fares(spark, data_dir))
    )
    train = split_fares.filter("is_train")
    test = split_fares.filter("NOT is_train")
    if train.isEmpty():
        return test.selectExpr("row_index", "price", "double(NULL) AS prediction")
    model_path = new_folder(spark, "chain")
    fit_pipeline(train, LinearRegression(labelCol="price")).save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(test)
        .select("row_index", "price", "prediction")
    )


def route_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate price model for each route and class.

    Routes with too few fares or collinear features are listed without a model.
    """
    return small_fits.fit_route_models(_read_fares(spark, data_dir))


def least_absolute_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression and return its coefficients and MAE.

    This is far more robust than least squares to outliers, such as a price entered 10x too high.
    """
    encoded_fares = _read_encoded_fares(spark, data_dir)
    model, mae = fit_least_absolute(
        encoded_fares, list(_UNSCALED_FEATURE_COLUMNS.values()), "price"
    )
    return model.table(spark, _UNSCALED_FEATURE_COLUMNS).withColumn(
        "mae", expr(literal(mae))
    )


def category_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one effect per category value and return the fitted price of each valid fare.

    The plain regression treats category codes as numeric, although their magnitude is meaningless.
    """
    predictions = effects.fit_category_effects(_read_fares(spark, data_dir))
    return predictions.select("row_index", "price", "prediction")


def nonlinear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with both the linear and the multiplicative model.

    Only the multiplicative model captures interactions between class, duration and booking time.
    """
    holdout = HoldoutSplit.of(_read_fares(spark, data_dir)).stored(
        "row_index", *NUMERIC_FEATURES
    )
    linear_predictions, multiplicative_model = run_concurrently(
        spark,
        lambda: holdout.predictions("linear_prediction"),
        lambda: MultiplicativeModel.fit(holdout.train_rows),
    )
    predictions = multiplicative_model.predict(linear_predictions)
    return predictions.select("row_index", "price", "linear_prediction", "prediction")
