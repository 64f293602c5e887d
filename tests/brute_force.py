"""Reference implementations in plain Python and NumPy, written for clarity rather than speed."""

import csv
import hashlib
import json
import math
import re
from collections import Counter

import numpy as np

from fareline.schema import (
    CATEGORICAL_COLUMNS,
    FARE_COLUMNS,
    CATEGORICAL_FEATURES,
    JSON_ROW_NUMBER,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    REQUIRED_FIELDS,
)

MESSAGE_FIELDS = (JSON_ROW_NUMBER, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)


def is_number(value):
    return (
        isinstance(value, (int, float))
        and not isinstance(value, bool)
        and math.isfinite(value)
    )


def parse_json_object(payload):
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_messages(messages):
    """Return the offset and parsed payload of each JSON object message, sorted by offset."""
    parsed = sorted(
        (m["msg_offset"], parse_json_object(m["payload"])) for m in messages
    )
    return [(offset, record) for offset, record in parsed if record is not None]


def text(record, field_name):
    value = record.get(field_name) if isinstance(record, dict) else None
    return value if isinstance(value, str) else None


def parse_complete_envelopes(messages):
    """Return the offset, airline and values of each envelope with all twelve numeric fields."""
    return [
        (
            offset,
            text(record.get("not_transformed"), "airline"),
            [transformed[name] for name in MESSAGE_FIELDS],
        )
        for offset, record in parse_json_messages(messages)
        if isinstance(transformed := record.get("transformed"), dict)
        and all(is_number(transformed.get(name)) for name in MESSAGE_FIELDS)
    ]


def results(messages):
    return [
        record
        for _, record in parse_json_messages(messages)
        if is_number(record.get("true_value"))
        and is_number(record.get("predicted_value"))
    ]


def _parse_number(field, bits=None):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", field or ""):
        return None
    if bits is None:
        return float(field)
    integer_part = int(field.split(".")[0])
    return (
        integer_part if -(2 ** (bits - 1)) <= integer_part < 2 ** (bits - 1) else None
    )


def parse_fares(lines):
    fares = []
    for line in lines:
        if line["line_no"] != 1 and (line["line_text"] or "").strip(" "):
            raw_fields = next(csv.reader([line["line_text"]]))
            fields = [field or None for field in raw_fields] + [None] * len(
                FARE_COLUMNS
            )
            fare = dict(zip(FARE_COLUMNS, fields), file_name=line["file_name"])
            for name, bits in {
                "row_index": 64,
                "duration": None,
                "days_left": 32,
                "price": 32,
            }.items():
                fare[name] = _parse_number(fare[name], bits)
            fares.append(fare)
    return fares


def filter_numeric_fares(fares):
    return [
        fare for fare in fares if all(is_number(fare[name]) for name in NUMERIC_COLUMNS)
    ]


def filter_valid_fares(fares):
    return [
        f
        for f in filter_numeric_fares(fares)
        if all(f[name] is not None for name in REQUIRED_FIELDS)
    ]


def frequency_codes(values):
    counts = Counter(str(value) for value in values if value is not None)
    ranked = sorted(counts, key=lambda value: (-counts[value], value.encode()))
    return {value: code for code, value in enumerate(ranked)}


def build_features(fares, fitted_on=None, scaled=False):
    """Build the ten fare features, with codes and standard deviations from ``fitted_on``."""
    fitted_on = fares if fitted_on is None else fitted_on
    columns = []
    for name in CATEGORICAL_FEATURES:
        codes = frequency_codes(fare[name] for fare in fitted_on)
        columns.append([codes.get(fare[name], len(codes)) for fare in fares])
    for name in NUMERIC_FEATURES:
        scale = (
            np.std([fare[name] for fare in fitted_on], ddof=1)
            if scaled and fitted_on
            else 1
        )
        columns.append([fare[name] / scale for fare in fares])
    return np.array(columns, dtype=float).T


def extract_prices(fares):
    return np.array([fare["price"] for fare in fares], dtype=float)


def encode_labels(fares):
    codes = frequency_codes(fare["price"] for fare in fares)
    return np.array([codes[str(fare["price"])] for fare in fares], dtype=float)


def buckets(fares):
    digests = (
        hashlib.md5(str(fare["row_index"]).encode()).hexdigest() for fare in fares
    )
    return np.array([int(digest[:8], 16) % 100 for digest in digests], dtype=int)


def fit_least_squares(x, y, l2_penalty=0.0):
    """Fit least squares by SVD of the design matrix and return a prediction function."""
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    design_matrix = np.vstack(
        [(x - mean) / scale, np.sqrt(l2_penalty * len(x)) * np.eye(x.shape[1])]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
    )[0]
    return lambda features: y.mean() + (features - mean) / scale @ coefficients


def predict_additive_prices(fares):
    """Return fitted prices from a linear model of numeric and one-hot encoded features."""
    columns = [
        np.array(
            [[fare[name] for name in NUMERIC_FEATURES] for fare in fares], dtype=float
        )
    ]
    for name in CATEGORICAL_COLUMNS:
        _, codes = np.unique([repr(fare[name]) for fare in fares], return_inverse=True)
        columns.append(codes[:, None] == np.arange(codes.max() + 1))
    design_matrix = np.hstack(columns)
    design_matrix /= np.linalg.norm(design_matrix, axis=0)
    return (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix.T @ design_matrix,
            design_matrix.T @ extract_prices(fares),
            rcond=1e-11,
        )[0]
    )


def has_full_rank(x):
    if len(x) <= x.shape[1] or not np.ptp(x, axis=0).all():
        return False
    return (
        np.linalg.matrix_rank((x - x.mean(axis=0)) / x.std(axis=0), 1e-8) == x.shape[1]
    )


def mse_mae(predicted, actual):
    return float(np.mean((predicted - actual) ** 2)), float(
        np.mean(np.abs(predicted - actual))
    )


def is_quantile(value, values, quantile, tolerance=0.01):
    values = np.array(values)
    lower_rank = np.mean(values < value)
    upper_rank = np.mean(values <= value)
    return (
        value in values
        and lower_rank <= quantile + tolerance
        and upper_rank >= quantile - tolerance
    )
