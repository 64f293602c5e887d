"""Tests for category-effect models on synthetic fares with high-cardinality columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from fareline.models import effects
from fareline.models.multiplicative import MultiplicativeModel
from fareline.models.validation import HoldoutSplit
from fareline.operators.features import FeatureEncoder
from fareline.queries import regression
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    FARE_COLUMNS,
    FARE_SCHEMA,
    NUMERIC_FEATURES,
)
from fareline.sources.catalog import table_path
from fareline.workspace import create_local_df
from tests import brute_force as brute


def generate_fares(count, cardinalities):
    """Generate fares priced by multiplicative effects, with about 1% of prices set to zero."""
    rng = np.random.default_rng(count)
    codes = {
        name: rng.integers(0, cardinalities.get(name, 3), count)
        for name in CATEGORICAL_COLUMNS
    }
    # As in real data, a flight nearly always leaves from the same city.
    usual_origin = codes["flight"] % cardinalities.get("source_city", 3)
    codes["source_city"] = np.where(
        rng.random(count) < 0.9, usual_origin, codes["source_city"]
    )
    log_effects = sum(
        rng.normal(0, 0.4, size)[codes[name]] for name, size in cardinalities.items()
    )
    hours = rng.uniform(1, 9, count)
    days = rng.integers(-2, 900, count)
    prices = (
        5000
        * np.exp(log_effects + rng.normal(0, 0.03, count))
        * hours**0.3
        / (days + 9) ** 0.1
    )
    prices[rng.random(count) < 0.01] = 0
    columns = [np.arange(count), *(c.astype(str) for c in codes.values()), hours, days]
    rows = zip(*(column.tolist() for column in [*columns, prices.astype(int)]))
    return [dict(zip(FARE_COLUMNS, row)) for row in rows]


def make_fares_df(spark, fares):
    return create_local_df(spark, [tuple(fare.values()) for fare in fares], FARE_SCHEMA)


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the columns of every DataFrame passed to F.broadcast."""
    recorded_columns = []
    original_broadcast = broadcast

    def record_broadcast(df):
        recorded_columns.append(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return recorded_columns


@pytest.mark.parametrize(
    "levels, block_entries", [(700, effects.BLOCK_ENTRIES), (40, 7000)]
)
def test_high_cardinality_effects_match_exact_fit(
    spark, monkeypatch, levels, block_entries
):
    monkeypatch.setattr(effects, "BLOCK_ENTRIES", block_entries)
    cardinalities = dict.fromkeys(["flight", "source_city", "destination_city"], levels)
    fares = generate_fares(6000, cardinalities)
    fitted_df = effects.fit_category_effects(make_fares_df(spark, fares))
    actual = dict(fitted_df.select("row_index", "prediction").collect())
    diffs = brute.predict_additive_prices(fares) - [
        actual[fare["row_index"]] for fare in fares
    ]
    assert np.sqrt(np.mean(diffs**2)) <= 0.002 * brute.extract_prices(fares).std()


def test_distributed_fit_is_exact_when_flights_exceed_block_size(
    spark, monkeypatch, broadcasts
):
    monkeypatch.setattr(effects, "BLOCK_ENTRIES", 3000)
    fares = generate_fares(3000, {"flight": 300, "source_city": 10})
    fares = [fare | {"airline": str(int(fare["flight"]) % 7)} for fare in fares]
    fitted_df = effects.fit_category_effects(make_fares_df(spark, fares))
    actual = dict(fitted_df.select("row_index", "prediction").collect())
    diffs = brute.predict_additive_prices(fares) - [
        actual[fare["row_index"]] for fare in fares
    ]
    assert broadcasts and not any("direction" in columns for columns in broadcasts)
    assert np.abs(diffs).max() <= 1e-6 * brute.extract_prices(fares).std()


def test_multiplicative_model_uses_every_city_and_class(spark, tmp_path):
    fares = generate_fares(60_000, {"destination_city": 3000, "class": 30})
    make_fares_df(spark, fares).write.parquet(table_path(tmp_path, "fares"))
    result = regression.nonlinear_price_model(spark, str(tmp_path)).toArrow()
    price, linear, multiplicative = (
        result[name].to_numpy() for name in result.schema.names[1:]
    )
    assert (price == 0).any() and np.isfinite(multiplicative).all()
    assert np.abs(multiplicative - price).sum() <= 0.4 * np.abs(linear - price).sum()


def test_multiplicative_model_learns_from_zero_prices(spark):
    fares = generate_fares(900, {"flight": 4})
    df = make_fares_df(
        spark, [fare | {"price": 0} if fare["class"] == "0" else fare for fare in fares]
    )
    encoded_df = FeatureEncoder.fit(df).transform(df)
    predictions_df = MultiplicativeModel.fit(encoded_df).predict(encoded_df)
    means = dict(predictions_df.groupBy("class").avg("prediction").collect())
    assert means["0"] == pytest.approx(0, abs=0.01 * means["1"])


def test_multiplicative_model_is_unchanged_when_flights_exceed_block_size(
    spark, monkeypatch, broadcasts
):
    df = make_fares_df(spark, generate_fares(2000, {"flight": 400}))
    encoded_df = FeatureEncoder.fit(df).transform(df)

    def collect_predictions():
        predictions_df = MultiplicativeModel.fit(encoded_df).predict(encoded_df)
        return dict(predictions_df.select("row_index", "prediction").collect())

    single_block_predictions = collect_predictions()
    monkeypatch.setattr(effects, "BLOCK_ENTRIES", 10_000)
    assert collect_predictions() == pytest.approx(single_block_predictions, rel=1e-6)
    assert broadcasts and not any("direction" in columns for columns in broadcasts)


def test_model_comparison_broadcasts_each_code_and_effect_once(
    spark, monkeypatch, tmp_path
):
    fares = [fare | {"days_left": 7} for fare in generate_fares(3000, {"flight": 400})]
    make_fares_df(spark, fares).write.parquet(table_path(tmp_path, "fares"))
    broadcast_row_count = spark.sparkContext.accumulator(0)
    original_broadcast = broadcast

    def count_rows(batches):
        for batch in batches:
            broadcast_row_count.add(batch.num_rows)
            yield batch

    def count_and_broadcast(df):
        return original_broadcast(df.mapInArrow(count_rows, df.schema))

    monkeypatch.setattr(F, "broadcast", count_and_broadcast)
    regression.nonlinear_price_model(spark, str(tmp_path)).toArrow()
    cardinalities = {
        name: len({fare[name] for fare in fares}) for name in CATEGORICAL_COLUMNS
    }
    # One code per flight, one effect per category value, and one booking curve step per class.
    max_rows = (
        cardinalities["flight"] + sum(cardinalities.values()) + cardinalities["class"]
    )
    assert cardinalities["flight"] < broadcast_row_count.value <= max_rows


def test_materialized_holdout_gives_same_predictions(spark):
    def collect_predictions(split):
        model = MultiplicativeModel.fit(split.train_rows)
        predictions_df = model.predict(split.predictions("linear"))
        return np.array(
            sorted(predictions_df.select("row_index", "linear", "prediction").collect())
        )

    holdout = HoldoutSplit.of(
        make_fares_df(spark, generate_fares(2000, {"flight": 400}))
    )
    materialized = holdout.stored("row_index", *NUMERIC_FEATURES)
    assert collect_predictions(materialized) == pytest.approx(
        collect_predictions(holdout), rel=1e-8
    )
