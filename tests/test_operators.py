"""Operator tests covering MLlib parity, degenerate inputs, and query plans."""

import itertools

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import array, expr, spark_partition_id

from fareline.functions.numbers import error_metric_exprs
from fareline.models.diagnostics import estimate_coefficients
from fareline.models.least_absolute import fit_least_absolute
from fareline.models.moments import Moments
from fareline.models.price_model import PriceModel
from fareline.models.stages import FareFeaturizer, FareFeaturizerModel
from fareline.operators import cleaning, dictionary, splits
from fareline.operators.density import compute_density_curves
from fareline.operators.features import FEATURE_VECTOR, assemble
from fareline.operators.histogram import compute_histograms
from fareline.operators.scaling import ScalerStats
from fareline.queries import encoding, monitoring, regression, runs
from fareline.schema import INDEXED_COLUMNS
from fareline.session import temporary_defaults
from fareline.sources.catalog import read_table
from fareline.workspace import (
    compute_aggregates,
    partition_count,
    create_local_df,
    repartition_if_needed,
)
from tests.support import assert_same_rows, collect_records

NAN = float("nan")


@pytest.fixture(scope="module")
def folder(open_tables):
    return str(open_tables("built").folder)


@pytest.fixture(scope="module")
def fares(spark, folder):
    return cleaning.filter_valid_fares(read_table(spark, folder, "fares"))


def test_frequency_codes_match_mllib_string_indexer(fares):
    # MLlib breaks ties by UTF-16 code units, so exclude the one value above U+FFFF.
    df = fares.filter("airline IS NULL OR ascii(airline) < 65536")
    output_cols = {**INDEXED_COLUMNS, "price": "label"}
    mllib_cols = [f"their_{name}" for name in output_cols.values()]
    indexer = StringIndexer(
        inputCols=list(output_cols), outputCols=mllib_cols, handleInvalid="keep"
    )
    encoded_df = dictionary.build_frequency_dictionary(df, list(output_cols)).encode(
        df, output_cols, True
    )
    for row in collect_records(indexer.fit(df).transform(encoded_df)):
        assert [row[name] for name in output_cols.values()] == [
            row[name] for name in mllib_cols
        ]


def test_scaling_regression_and_error_metrics_match_mllib(fares):
    model = PriceModel.fit(fares)
    df = model.predict(fares, "ours").withColumns(
        {
            "features": array_to_vector(expr(FEATURE_VECTOR)),
            "measures": array_to_vector(array("duration", "days_left")),
        }
    )
    df = StandardScaler(inputCol="measures", outputCol="scaled").fit(df).transform(df)
    df = LinearRegression(labelCol="price").fit(df).transform(df)
    comparison_df = df.withColumn("scaled", vector_to_array("scaled")).drop(
        "features", "measures"
    )
    for row in collect_records(comparison_df):
        assert [row["duration_scaled"], row["days_left_scaled"]] == pytest.approx(
            row["scaled"]
        )
        assert row["ours"] == pytest.approx(row["prediction"], abs=1e-5)
    metrics = compute_aggregates(df, error_metric_exprs("price", "ours"))
    for name in ("mse", "mae"):
        evaluator = RegressionEvaluator(labelCol="price", metricName=name)
        assert metrics[name] == pytest.approx(evaluator.evaluate(df))


def test_featurizer_save_and_load_preserves_params_and_encoder(
    spark, folder, fares, tmp_path
):
    model = FareFeaturizer("vector", withLabel=True, handleInvalid="skip").fit(fares)
    model.save(str(tmp_path / "stage"))
    all_fares_df = read_table(spark, folder, "fares")
    actual_df = FareFeaturizerModel.load(str(tmp_path / "stage")).transform(
        all_fares_df
    )
    encoded_df = model.encoder.transform(all_fares_df, with_label=True)
    expected_df = encoded_df.dropna(subset=["duration_scaled", "days_left_scaled"])
    assert expected_df.count() < all_fares_df.count()
    assert_same_rows(
        collect_records(
            actual_df.select("row_index", vector_to_array("vector"), "label")
        ),
        collect_records(expected_df.selectExpr("row_index", FEATURE_VECTOR, "label")),
    )


def test_constant_and_empty_columns_scale_to_zero_and_null(spark):
    df = create_local_df(
        spark, [(0.1, None), (0.1, NAN), (0.1, None), (NAN, None)], "a double, b double"
    )
    scaled_df = ScalerStats.fit(df, ["a", "b"]).apply(df, {"a": "x", "b": "y"})
    assert [(row["x"], row["y"]) for row in collect_records(scaled_df)] == [
        (0, None)
    ] * 3 + [(None, None)]


def test_assemble_applies_missing_feature_policy(spark):
    df = create_local_df(
        spark, [(1.0, 2), (NAN, 3), (float("inf"), None)], "a double, b int"
    )
    assert [
        row["n_missing"] for row in collect_records(assemble(df, ["a", "b"], "keep"))
    ] == [0, 1, 2]
    assert [
        row["features"] for row in collect_records(assemble(df, ["a", "b"], "skip"))
    ] == [[1, 2]]
    assert assemble(df.filter("b = 2"), ["a", "b"], "error").count() == 1
    with pytest.raises(PySparkException, match="a feature is missing"):
        assemble(df, ["a", "b"], "error").select("b").collect()


@pytest.mark.parametrize("key", ["id", None])
def test_random_split_is_stable_across_actions(spark, key):
    split_df = splits.split_at_random(spark.range(2000).repartition(3), key)
    train_ids, test_ids = (
        {row.id for row in split_df.filter(predicate).collect()}
        for predicate in ("is_train", "!is_train")
    )
    assert train_ids | test_ids == set(range(2000)) and not train_ids & test_ids
    assert train_ids == {
        row.id for row in split_df.repartition(5).filter("is_train").collect()
    }


def test_fit_is_exact_with_fewer_rows_than_features(spark):
    df = create_local_df(
        spark, [(1, 5, 2, 10), (2, 5, 9, 30)], "a int, b int, c int, y int"
    )
    model = Moments.empty("abcy").including(df).fit("abc", "y")
    assert [
        row["prediction"] for row in collect_records(model.predict(df))
    ] == pytest.approx([10, 30])
    assert model.coefficients["b"] == 0


@pytest.mark.parametrize(
    "prices",
    [
        [3, 9, 4, 12, 800, 14, 13],
        [2, 4, 6, 8, 10, 12, 14],
        [2, 4, 6, 8, 10, 12, 900],
        [5],
    ],
)
def test_least_absolute_error_matches_best_line_through_two_points(spark, prices):
    x, y = np.arange(len(prices)), np.array(prices)
    df = create_local_df(spark, list(zip(x.tolist(), prices)), "x int, y int").coalesce(
        1
    )
    candidate_maes = [
        np.abs(y[a] + (y[b] - y[a]) / (b - a) * (x - a) - y).mean()
        for a, b in itertools.combinations(x, 2)
    ]
    _, mae = fit_least_absolute(df, ["x"], "y")
    assert mae == pytest.approx(min(candidate_maes, default=0), rel=1e-3, abs=1e-9)


@pytest.mark.parametrize("second", ["7", "3 * id + 1"], ids=["constant", "collinear"])
def test_rank_deficient_fit_has_no_standard_errors(spark, second):
    df = spark.range(20).selectExpr("id AS a", f"{second} AS b", "id % 4 AS y")
    estimates = estimate_coefficients(
        Moments.empty("aby").including(df), dict(a="a", b="b"), "y"
    )
    assert [estimate.std_error for estimate in estimates] == [None] * 3


def test_small_parquet_file_is_repartitioned_despite_many_splits(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 150_000, 1, 1).selectExpr("xxhash64(id) AS value").write.parquet(
        path
    )
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    assert partition_count(df) == parallelism
    assert (
        repartition_if_needed(df).select(spark_partition_id()).distinct().count()
        == parallelism
    )


def test_temporary_defaults_do_not_override_session_config(spark):
    timezone_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    session_timezone = spark.conf.get(timezone_key)
    with temporary_defaults(spark, {timezone_key: "Asia/Tokyo", unset_key: "5000000"}):
        assert (spark.conf.get(timezone_key), spark.conf.get(unset_key)) == (
            session_timezone,
            "5000000",
        )
    assert (spark.conf.get(timezone_key), spark.conf.get(unset_key, None)) == (
        session_timezone,
        None,
    )


def test_constant_values_fall_in_middle_bin_and_have_no_density_curve(spark):
    df = create_local_df(
        spark, [("a", 7), ("a", 7), (None, 1), ("b", None)], "key string, value int"
    )
    bins = collect_records(compute_histograms(df, "value", ["key"]).orderBy("bin_no"))
    assert [row["n"] for row in bins] == [0] * 7 + [2] + [0] * 7
    assert (bins[0]["lower_edge"], bins[-1]["upper_edge"]) == (6.5, 7.5)
    assert compute_density_curves(df, "value", ["key"]).count() == 0


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_encoding_does_not_shuffle_fares(spark, folder, capsys):
    plan = get_query_plan(encoding.frequency_index(spark, folder), capsys)
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_running_regression_prunes_columns_and_avoids_single_partition(
    spark, folder, capsys
):
    plan = get_query_plan(regression.running_regression(spark, folder), capsys)
    assert "struct<row_index:bigint,days_left:int,price:int>" in plan
    assert "SinglePartition" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, folder, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        monitoring.largest_errors(spark, folder), capsys
    )
    assert "3, Partial" in get_query_plan(runs.best_runs(spark, folder), capsys)
