"""Tests comparing streaming models with a full-history refit at every message."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from fareline.queries import regression, streams
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    FARE_COLUMNS,
    JSON_ROW_NUMBER,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
)
from tests import brute_force as brute
from tests.support import assert_same_rows, parametrize_answer


def approx(value):
    return pytest.approx(value, rel=1e-6, abs=1e-5)


def sort_by_offset(answer):
    return answer.sort_by("msg_offset").to_pylist()


def sample_refit_indices(count):
    """Return all indices, or for long sequences the first 100 plus an evenly spaced sample."""
    return [i for i in range(count) if i < 100 or i % (1 + count // 600) == 0]


@pytest.fixture
def envelopes(tables):
    return brute.parse_complete_envelopes(tables.rows("encoded_messages"))


def envelopes_to_array(envelopes):
    return np.array([values for _, _, values in envelopes], dtype=float).reshape(-1, 12)


def fit_and_predict(history, sample):
    return brute.fit_least_squares(history[:, :-1], history[:, -1])(sample[:-1])


def assert_in_sample_predictions(rows, samples, warmup=None):
    warmup = np.empty((0, samples.shape[1])) if warmup is None else warmup
    assert [row["true_value"] for row in rows] == samples[:, -1].tolist()
    for i in sample_refit_indices(len(rows)):
        history = np.vstack([warmup, samples[: i + 1]])
        assert rows[i]["predicted_value"] == approx(
            fit_and_predict(history, samples[i])
        )


def assert_squared_errors(rows):
    for row in rows:
        assert row["sq_error"] == pytest.approx(
            (row["true_value"] - row["predicted_value"]) ** 2
        )


@parametrize_answer(streams.stream_model_job)
def test_model_is_refit_on_each_message_before_scoring(answer, envelopes):
    rows = sort_by_offset(answer)
    assert [(r["msg_offset"], r["airline"]) for r in rows] == [e[:2] for e in envelopes]
    assert_in_sample_predictions(rows, envelopes_to_array(envelopes))
    assert_squared_errors(rows)


@parametrize_answer(streams.stream_warm_start)
def test_warmup_rows_are_counted_once(answer, envelopes, tables):
    warmup = [
        [fare[name] for name in FARE_COLUMNS[1:]]
        for fare in tables.rows("warmup_fares")
    ]
    rows = sort_by_offset(answer)
    expected = [
        (envelope[0], len(warmup) + n) for n, envelope in enumerate(envelopes, 1)
    ]
    assert [(row["msg_offset"], row["n_fitted"]) for row in rows] == expected
    assert_in_sample_predictions(
        rows, envelopes_to_array(envelopes)[:, 1:], np.reshape(warmup, (-1, 11))
    )


@parametrize_answer(streams.stream_predict_first)
def test_predictions_use_only_earlier_messages(answer, envelopes):
    rows = sort_by_offset(answer)
    samples = envelopes_to_array(envelopes)[:, 1:]
    expected = [
        (envelope[0], n, envelope[2][-1]) for n, envelope in enumerate(envelopes)
    ]
    assert [(r["msg_offset"], r["n_before"], r["true_value"]) for r in rows] == expected
    for i in sample_refit_indices(len(rows)):
        if brute.has_full_rank(samples[:i, :-1]):
            assert rows[i]["predicted_value"] == approx(
                fit_and_predict(samples[:i], samples[i])
            )
        else:
            assert rows[i]["predicted_value"] is None


@parametrize_answer(streams.stream_microbatch_refit)
def test_model_is_refit_on_each_microbatch_before_scoring(answer, envelopes):
    rows = sort_by_offset(answer)
    samples = envelopes_to_array(envelopes)[:, 1:]
    offsets = [envelope[0] for envelope in envelopes]
    assert [row["msg_offset"] for row in rows] == offsets
    end_offsets = sorted({row["fit_through"] for row in rows})
    assert len(end_offsets) >= min(2, len(rows))
    counts = [offsets.index(end_offset) + 1 for end_offset in end_offsets]
    for start, count, end_offset in zip([0, *counts], counts, end_offsets):
        batch = rows[start:count]
        assert {(row["fit_through"], row["n_fitted"]) for row in batch} == {
            (end_offset, count)
        }
        model = brute.fit_least_squares(samples[:count, :-1], samples[:count, -1])
        assert [row["predicted_value"] for row in batch] == approx(
            model(samples[start:count, :-1])
        )


@parametrize_answer(streams.stream_fit_state)
def test_stored_moments_reproduce_fit_on_all_messages(answer, envelopes):
    assert answer["n"].to_pylist() == [len(envelopes)] * (11 if envelopes else 0)
    if envelopes:
        by_term = {row["term"]: row["coefficient"] for row in answer.to_pylist()}
        samples = envelopes_to_array(envelopes)[:, 1:]
        x = samples[:, :-1]
        slopes = [by_term[name] for name in (*CATEGORICAL_COLUMNS, *NUMERIC_FEATURES)]
        assert by_term["intercept"] + x @ slopes == approx(
            brute.fit_least_squares(x, samples[:, -1])(x)
        )


@parametrize_answer(streams.stream_end_to_end_job)
def test_raw_messages_are_encoded_scored_and_monitored(answer, tables):
    codes = {name: {} for name in CATEGORICAL_COLUMNS}
    airline_counts = Counter()
    expected = []
    samples = []
    for offset, payload in brute.parse_json_messages(tables.rows("fare_messages")):
        values = {name: brute.text(payload, name) for name in CATEGORICAL_COLUMNS}
        encoded = [
            codes[n].setdefault(v, len(codes[n]))
            for n, v in values.items()
            if v is not None
        ]
        numeric_values = [
            payload.get(name) for name in (JSON_ROW_NUMBER, *NUMERIC_COLUMNS)
        ]
        if len(encoded) == len(CATEGORICAL_COLUMNS) and all(
            map(brute.is_number, numeric_values)
        ):
            airline_counts[values["airline"]] += 1
            expected.append(
                (offset, values["airline"], airline_counts[values["airline"]])
            )
            samples.append([*encoded, *numeric_values])
    rows = sort_by_offset(answer)
    assert [
        (r["msg_offset"], r["airline"], r["airline_count"]) for r in rows
    ] == expected
    assert_in_sample_predictions(rows, np.array(samples, dtype=float).reshape(-1, 12))
    assert_squared_errors(rows)


@parametrize_answer(regression.per_record_error)
def test_per_record_batch_predictions_match_streaming_reference(answer, tables):
    codes = {name: {} for name in CATEGORICAL_COLUMNS}
    expected, samples = [], []
    for fare in sorted(tables.rows("fares"), key=lambda fare: fare["row_index"]):
        non_null_cols = (name for name in CATEGORICAL_COLUMNS if fare[name] is not None)
        encoded = [
            codes[name].setdefault(fare[name], len(codes[name]))
            for name in non_null_cols
        ]
        numeric_values = [fare[name] for name in ("row_index", *NUMERIC_COLUMNS)]
        if len(encoded) == len(CATEGORICAL_COLUMNS) and all(
            map(brute.is_number, numeric_values)
        ):
            expected.append((fare["row_index"], fare["airline"]))
            samples.append([*encoded, *numeric_values])
    rows = answer.sort_by("row_index").to_pylist()
    assert [(row["row_index"], row["airline"]) for row in rows] == expected
    assert_in_sample_predictions(rows, np.array(samples, dtype=float).reshape(-1, 12))
    assert_squared_errors(rows)


@parametrize_answer(streams.stream_saved_model_scoring)
def test_saved_batch_model_scores_streaming_offers(answer, tables):
    fares = brute.filter_valid_fares(tables.rows("fares"))
    offers = [
        {
            **payload,
            **{name: brute.text(payload, name) for name in CATEGORICAL_COLUMNS},
            "offset": offset,
        }
        for offset, payload in brute.parse_json_messages(tables.rows("fare_messages"))
        if all(brute.is_number(payload.get(name)) for name in NUMERIC_FEATURES)
    ]
    expected = []
    if offers:
        model = brute.fit_least_squares(
            brute.build_features(fares), brute.extract_prices(fares)
        )
        expected = [
            (
                o["offset"],
                float(o["price"]) if brute.is_number(o.get("price")) else None,
                predicted,
            )
            for o, predicted in zip(
                offers, model(brute.build_features(offers, fares)).tolist()
            )
        ]
    assert_same_rows(answer.to_pylist(), expected, 1e-7)


def parse_offers(messages):
    """Yield (offset, raw fields, encoded fields) per JSON object, with None for missing fields."""
    codes = {name: {None: None} for name in CATEGORICAL_COLUMNS}
    for offset, payload in brute.parse_json_messages(messages):
        raw = {name: payload.get(name) for name in brute.MESSAGE_FIELDS}
        raw = {
            name: value if brute.is_number(value) else None
            for name, value in raw.items()
        }
        raw |= {name: brute.text(payload, name) for name in CATEGORICAL_COLUMNS}
        encoded = {
            n: codes[n].setdefault(raw[n], len(codes[n]) - 1)
            for n in CATEGORICAL_COLUMNS
        }
        yield offset, raw, raw | encoded


@parametrize_answer(streams.stream_lakehouse_job)
def test_gold_layer_keeps_valid_offers_and_deduplicates_retries(answer, tables):
    newest_first = sorted(tables.rows("fare_messages"), key=lambda m: -m["msg_offset"])
    deduped = {(m["msg_key"], m["payload"], m["sent_at"]): m for m in newest_first}
    offers = brute.filter_valid_fares(
        [raw | {"at": offset} for offset, raw, _ in parse_offers(deduped.values())]
    )
    features = brute.build_features(offers, scaled=True).tolist()
    expected = [
        (offer["at"], float(offer["price"]), x) for offer, x in zip(offers, features)
    ]
    assert_same_rows(answer.to_pylist(), expected)


@parametrize_answer(streams.stream_model_comparison_job)
def test_saved_and_online_models_are_evaluated_on_same_hourly_offers(answer, tables):
    messages = tables.rows("fare_messages")
    fares = brute.filter_valid_fares(tables.rows("fares"))
    hours = {
        m["msg_offset"]: m["sent_at"].replace(minute=0, second=0, microsecond=0)
        for m in messages
    }
    columns = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    offers = [
        offer
        for offer in parse_offers(messages)
        if None not in map(offer[2].get, columns)
    ]
    samples = np.array(
        [[encoded[name] for name in columns] for _, _, encoded in offers], dtype=float
    )
    scored_by_hour = defaultdict(list)
    if offers:
        model = brute.fit_least_squares(
            brute.build_features(fares), brute.extract_prices(fares)
        )
        saved_preds = model(brute.build_features([raw for _, raw, _ in offers], fares))
        for i, (offset, raw, _) in enumerate(offers):
            if brute.has_full_rank(samples[:i, :-1]):
                online_pred = fit_and_predict(samples[:i], samples[i])
                scored_by_hour[hours[offset]].append(
                    (raw["price"], saved_preds[i], online_pred)
                )
    expected = []
    for hour, group in scored_by_hour.items():
        prices, *predictions = np.array(group).T
        expected.append(
            (hour, len(group), [brute.mse_mae(preds, prices) for preds in predictions])
        )
    assert_same_rows(answer.to_pylist(), expected, 1e-6)


@parametrize_answer(streams.stream_output_audit_job)
def test_audit_covers_every_published_field(answer, tables):
    offers = list(parse_offers(tables.rows("fare_messages")))
    complete_rows = [
        list(encoded.values())
        for _, _, encoded in offers
        if None not in encoded.values()
    ]
    samples = np.array(complete_rows, dtype=float).reshape(-1, 12)
    predicted = np.array(
        [fit_and_predict(samples[: i + 1], sample) for i, sample in enumerate(samples)]
    )
    squared_errors = (predicted - samples[:, -1]) ** 2
    fields = {
        ("processing", f"{prefix}.{name}"): [offer[i][name] for offer in offers]
        for i, prefix in enumerate(("not_transformed", "transformed"), 1)
        for name in brute.MESSAGE_FIELDS
    }
    fields |= {
        ("model_results", "true_value"): samples[:, -1],
        ("model_results", "predicted_value"): predicted,
        ("model_results", "metric_rmse"): squared_errors,
        ("model_results", "airline"): complete_rows,
        ("metrics", "MSE"): squared_errors,
    }
    string_fields = {
        "airline",
        *(f"not_transformed.{name}" for name in CATEGORICAL_COLUMNS),
    }
    expected = []
    for (topic, field), values in fields.items():
        non_null = [value for value in values if value is not None]
        total = (
            float(sum(non_null)) if non_null and field not in string_fields else None
        )
        expected.append((topic, field, len(values), len(non_null), total))
    assert len(expected) == 29
    assert_same_rows(answer.to_pylist(), expected, 1e-6)
