"""Test sampling and approximate queries against exact results and documented error bounds."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareline.queries import encoding, jobs, monitoring, streams
from fareline.schema import CATEGORICAL_COLUMNS, FARE_COLUMNS
from tests import brute_force as brute
from tests.support import assert_same_rows, parametrize_answer


def group_values(rows, key_columns, value_fn):
    groups = defaultdict(list)
    for row in rows:
        key = tuple(row.get(name) for name in key_columns)
        if all(isinstance(part, str) for part in key) and value_fn(row) is not None:
            groups[key].append(value_fn(row))
    return groups


def to_message_fields(fare):
    """Return a fare as (message field, value) pairs, replacing NaN and infinity with None."""
    values = (fare[name] for name in FARE_COLUMNS)
    sanitized = (
        None if isinstance(v, float) and not math.isfinite(v) else v for v in values
    )
    return list(zip(brute.MESSAGE_FIELDS, sanitized))


@parametrize_answer(jobs.fare_publish_job)
def test_published_messages_are_uniform_sample_of_fares(answer, tables):
    fares = {fare["row_index"]: fare for fare in tables.rows("fares")}
    messages = answer.to_pylist()
    for message in messages:
        assert list(json.loads(message["payload"]).items()) == to_message_fields(
            fares[message["row_index"]]
        )
    n, sqrt_n = len(fares), math.sqrt(len(fares))
    assert abs(len(messages) - n) <= 6 * sqrt_n
    key_counts = Counter(message["msg_key"] for message in messages)
    assert set(key_counts) <= {"1", "2", "3"}
    assert all(abs(key_counts[key] - n / 3) <= 4 * sqrt_n for key in "123")
    assert (
        abs(len({m["row_index"] for m in messages}) - (1 - 1 / math.e) * n)
        <= 3 * sqrt_n
    )


@parametrize_answer(encoding.sample_with_replacement)
def test_sample_with_replacement_preserves_values_and_has_duplicates(answer, tables):
    fares = {
        fare["row_index"]: to_message_fields(fare) for fare in tables.rows("fares")
    }
    sample = answer.to_pylist()
    assert all(to_message_fields(fare) == fares[fare["row_index"]] for fare in sample)
    n, sqrt_n = len(fares), math.sqrt(len(fares))
    assert abs(len(sample) - n) <= 6 * sqrt_n
    assert (
        abs(len({fare["row_index"] for fare in sample}) - (1 - 1 / math.e) * n)
        <= 3 * sqrt_n
    )


@parametrize_answer(encoding.json_envelope)
def test_envelopes_contain_raw_and_encoded_fares(answer, tables):
    fares = sorted(tables.rows("fares"), key=lambda fare: fare["row_index"])
    messages = answer.sort_by("msg_offset").to_pylist()
    codes = {name: {} for name in CATEGORICAL_COLUMNS}
    for fare, message in zip(fares, messages, strict=True):
        encoded = {
            name: mapping.setdefault(fare[name], len(mapping))
            for name, mapping in codes.items()
            if fare[name] is not None
        }
        raw = dict(to_message_fields(fare))
        assert (message["msg_offset"], message["msg_key"]) == (fare["row_index"], "1")
        assert json.loads(message["payload"]) == {
            "not_transformed": raw,
            "transformed": raw | encoded,
        }


@parametrize_answer(encoding.random_split)
def test_random_split_is_complete_and_unbiased(answer, tables):
    fares = [
        (fare["row_index"], fare["flight"], fare["price"])
        for fare in tables.rows("fares")
    ]
    assert_same_rows(answer.drop_columns("is_train").to_pylist(), fares)
    rows = answer.sort_by("row_index").to_pylist()
    flags_per_flight = group_values(
        rows, ["flight"], lambda row: row["is_train"]
    ).values()
    train_flags = [row["is_train"] for row in rows]
    for subset in (
        train_flags,
        train_flags[::2],
        train_flags[: len(train_flags) // 3],
        *flags_per_flight,
    ):
        assert abs(sum(subset) - 0.75 * len(subset)) <= 3 * math.sqrt(len(subset))


@parametrize_answer(encoding.category_cardinality_approx)
def test_cardinalities_are_within_five_percent(answer, tables):
    fares = tables.rows("fares")
    assert answer["column_name"].to_pylist() == [*CATEGORICAL_COLUMNS, "price"]
    for row in answer.to_pylist():
        values = [
            fare[row["column_name"]]
            for fare in fares
            if fare[row["column_name"]] is not None
        ]
        assert (row["n_values"], row["n_null"]) == (
            len(values),
            len(fares) - len(values),
        )
        assert row["n_distinct"] == pytest.approx(len(set(values)), rel=0.05)


@parametrize_answer(monitoring.price_quantiles_approx)
def test_route_quantiles_are_within_rank_tolerance(answer, tables):
    prices_by_route = group_values(
        tables.rows("fares"), ["source_city", "destination_city"], lambda f: f["price"]
    )
    assert answer.num_rows == len(prices_by_route)
    for row in answer.to_pylist():
        prices = prices_by_route[row["source_city"], row["destination_city"]]
        assert (row["n"], row["min_price"], row["max_price"]) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert all(
            brute.is_quantile(row[f"p{p}"], prices, p / 100) for p in (10, 50, 90)
        )


@parametrize_answer(streams.stream_error_quantiles)
def test_error_quantiles_are_within_rank_tolerance(answer, tables):
    results = brute.results(tables.rows("result_messages"))
    errors_by_airline = group_values(
        results, ["airline"], lambda r: abs(r["true_value"] - r["predicted_value"])
    )
    assert answer.num_rows == len(errors_by_airline)
    for row in answer.to_pylist():
        errors = errors_by_airline[(row["airline"],)]
        assert row["n"] == len(errors)
        assert all(
            brute.is_quantile(row[f"p{p}"], errors, p / 100) for p in (50, 90, 95)
        )


@parametrize_answer(monitoring.price_density_approx)
def test_binned_density_approximates_exact_kde(answer, tables):
    prices_by_class = group_values(
        tables.rows("fares"), ["class"], lambda fare: fare["price"]
    )
    curves = group_values(
        answer.sort_by("point_no").to_pylist(), ["class"], lambda row: row
    )
    assert set(curves) == {
        key for key, prices in prices_by_class.items() if len(set(prices)) > 1
    }
    for key, curve in curves.items():
        prices = np.array(prices_by_class[key], dtype=float)
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        grid = np.linspace(
            prices.min() - 3 * bandwidth, prices.max() + 3 * bandwidth, 200
        )
        exact = np.array(
            [np.exp(-0.5 * ((x - prices) / bandwidth) ** 2).mean() for x in grid]
        )
        exact /= bandwidth * math.sqrt(2 * math.pi)
        assert [point["x"] for point in curve] == pytest.approx(grid, abs=1e-6)
        assert [point["density"] for point in curve] == pytest.approx(
            exact, abs=0.003 * exact.max()
        )


@parametrize_answer(streams.stream_frequent_flights)
def test_heavy_hitters_include_frequent_flights_and_exclude_rare_ones(answer, tables):
    offers = brute.parse_json_messages(tables.rows("fare_messages"))
    counts = Counter(
        f for _, offer in offers if (f := brute.text(offer, "flight")) is not None
    )
    total = counts.total()
    reported = {row["flight"]: row for row in answer.to_pylist()}
    assert {flight for flight, n in counts.items() if n >= 0.01 * total} <= set(
        reported
    )
    for flight, row in reported.items():
        assert row["n_total"] == total
        assert counts[flight] >= 0.005 * total
        assert 0 <= counts[flight] - row["n_estimate"] <= 0.001 * total


@parametrize_answer(monitoring.bootstrap_error_spread)
def test_bootstrap_standard_errors_approximate_analytic_values(answer, tables):
    results = brute.results(tables.rows("result_messages"))
    residuals = np.array(
        [result["true_value"] - result["predicted_value"] for result in results]
    )
    assert answer["metric"].to_pylist() == ["MSE", "MAE"]
    for row, losses in zip(answer.to_pylist(), (residuals**2, np.abs(residuals))):
        assert row["n"] == len(results)
        if not results:
            assert row["estimate"] is row["std_error"] is None
            continue
        assert row["estimate"] == pytest.approx(losses.mean())
        assert row["std_error"] == pytest.approx(
            losses.std() / math.sqrt(len(losses)), rel=0.35
        )
