"""SQL expressions for numeric parsing, validation and prediction error metrics."""

from __future__ import annotations

import json
from collections.abc import Iterable

# An optional sign, digits and an optional fractional part; surrounding spaces are ignored.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def literal(value: float | None) -> str:
    """Build a SQL double literal that round-trips through Spark exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable[float]) -> str:
    """Build an ``array<double>`` literal from one JSON string, so long arrays parse quickly."""
    return f"from_json('{json.dumps([float(value) for value in values])}', 'array<double>')"


def is_finite(value: str) -> str:
    """Build a predicate that is true unless the value is NaN or infinite, and null for null input.

    A single comparison is enough because Spark orders NaN above infinity.
    """
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def parse_number(text: str, dtype: str) -> str:
    """Build an expression that casts a plain decimal string to ``double``, ``int`` or ``bigint``.

    Integer casts truncate toward zero. Any other format, or a value that overflows, yields null.
    """
    if dtype == "double":
        cast_expr = finite_or_null(f"try_cast({text} AS double)")
    else:
        cast_expr = f"try_cast(substring_index({text}, '.', 1) AS {dtype})"
    return f"IF({text} RLIKE r'{DECIMAL_PATTERN}', {cast_expr}, NULL)"


def squared_error(actual: str, predicted: str) -> str:
    """Build an expression for the squared difference between predicted and actual values."""
    return f"(({predicted}) - {actual}) * (({predicted}) - {actual})"


def error_metric_exprs(actual: str, predicted: str) -> dict[str, str]:
    """Return named aggregate expressions for row count, bias (mean error), MSE and MAE."""
    return {
        "n": "count(*)",
        "bias": f"avg(({predicted}) - {actual})",
        "mse": f"avg({squared_error(actual, predicted)})",
        "mae": f"avg(abs(({predicted}) - {actual}))",
    }
