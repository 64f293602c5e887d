"""JSON message schemas for the four topics, with their parsers and serializers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fareline.functions.json_fields import Field, parse_payloads
from fareline.functions.numbers import finite_or_null
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CODE_COLUMNS,
    FARE_COLUMNS,
    JSON_ROW_NUMBER,
    NUMERIC_COLUMNS,
)

# An envelope has two sections: the raw offer, and the same offer with its categories encoded.
RAW_SECTION = "not_transformed"
ENCODED_SECTION = "transformed"

# All messages downstream of the producers share one key, which keeps them in one partition.
CONSTANT_MESSAGE_KEY = "'1'"

# Message timestamps are in UTC. Neither expression depends on the session time zone.
NOW = "convert_timezone('UTC', localtimestamp())"
SENT_HOUR = (
    "(CAST(date(sent_at) AS timestamp_ntz) + make_dt_interval(0, hour(sent_at)))"
)

# Extracts the row number from a ``build_offer_messages`` payload, where it is the first field.
PUBLISHED_ROW_NUMBER = (
    "try_cast(split_part(substring_index(payload, ',', 1), ':', -1) AS bigint)"
)

# The row number must be an integer when used as an ID, but can be any number as a model feature.
OFFER_FIELDS = {
    "row_index": Field((JSON_ROW_NUMBER,), "integer"),
    "row_number": Field((JSON_ROW_NUMBER,), "number"),
    **{name: Field((name,), "text") for name in CATEGORICAL_COLUMNS},
    **{name: Field((name,), "number") for name in NUMERIC_COLUMNS},
}

# Preserves a parsed offer's row number: an exact integer if possible, otherwise fractional.
_ANY_ROW_NUMBER = "coalesce(CAST(row_index AS variant), CAST(row_number AS variant))"

# The twelve numeric inputs to the online model.
ENCODED_FIELDS = {
    "row_number": Field((ENCODED_SECTION, JSON_ROW_NUMBER), "number"),
    **{
        code_col: Field((ENCODED_SECTION, name), "number")
        for name, code_col in CODE_COLUMNS.items()
    },
    **{name: Field((ENCODED_SECTION, name), "number") for name in NUMERIC_COLUMNS},
}

RESULT_FIELDS = {
    "true_value": Field(("true_value",), "number"),
    "predicted_value": Field(("predicted_value",), "number"),
    "airline": Field(("airline",), "text"),
}

METRIC_FIELD = Field(("MSE",), "number")


def all_present_expr(columns: Sequence[str]) -> str:
    """Build a SQL predicate matching JSON object messages with all ``columns`` non-null."""
    return " AND ".join(["is_object", *(f"{name} IS NOT NULL" for name in columns)])


def parse_offers(
    messages: DataFrame, columns: Sequence[str] = FARE_COLUMNS
) -> DataFrame:
    """Parse raw messages, adding ``is_object`` and the requested columns."""
    return parse_payloads(messages, {name: OFFER_FIELDS[name] for name in columns})


def extract_offers(
    messages: DataFrame, columns: Sequence[str] = FARE_COLUMNS
) -> DataFrame:
    """Filter raw messages to JSON objects and replace the payload with the requested columns."""
    return (
        parse_offers(messages, columns).filter("is_object").drop("is_object", "payload")
    )


def parse_encoded_offers(messages: DataFrame) -> DataFrame:
    """Parse envelopes, adding ``is_object``, the encoded section's fields and the airline name."""
    airline_field = OFFER_FIELDS["airline"].inside(RAW_SECTION)
    return parse_payloads(messages, {**ENCODED_FIELDS, "airline": airline_field})


def unpack_envelopes(messages: DataFrame) -> DataFrame:
    """Flatten each envelope into its offset, raw offer fields and integer category codes."""
    fields = {
        **{
            name: OFFER_FIELDS[name].inside(RAW_SECTION)
            for name in ("row_index", *CATEGORICAL_COLUMNS)
        },
        **{
            code_col: Field((ENCODED_SECTION, name), "integer")
            for name, code_col in CODE_COLUMNS.items()
        },
        **{name: OFFER_FIELDS[name].inside(RAW_SECTION) for name in NUMERIC_COLUMNS},
    }
    return (
        parse_payloads(messages, fields)
        .filter("is_object")
        .select("msg_offset", *fields)
    )


def results(messages: DataFrame) -> DataFrame:
    """Parse result messages, keeping those with both an actual and a predicted price."""
    parsed_df = parse_payloads(messages, RESULT_FIELDS)
    valid_df = parsed_df.filter(all_present_expr(["true_value", "predicted_value"]))
    return valid_df.select("msg_offset", "sent_at", *RESULT_FIELDS)


def extract_squared_errors(messages: DataFrame) -> DataFrame:
    """Return the offset and ``sq_error`` of each metric message that has a squared error."""
    parsed_df = parse_payloads(messages, {"sq_error": METRIC_FIELD})
    return parsed_df.filter(all_present_expr(["sq_error"])).select(
        "msg_offset", "sq_error"
    )


def _struct_expr(field_exprs: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
        + ")"
    )


def _json_expr(field_exprs: Mapping[str, str]) -> str:
    return f"to_json({_struct_expr(field_exprs)}, map('ignoreNullFields', 'false'))"


def _offer_field_exprs(
    category_exprs: Mapping[str, str], row_number_expr: str = "row_index"
) -> dict[str, str]:
    numeric_exprs = {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    return {JSON_ROW_NUMBER: row_number_expr, **category_exprs, **numeric_exprs}


def _build_messages(
    df: DataFrame, field_exprs: Mapping[str, str], key_expr: str = CONSTANT_MESSAGE_KEY
) -> DataFrame:
    return df.selectExpr(
        "msg_offset",
        f"{key_expr} AS msg_key",
        f"{_json_expr(field_exprs)} AS payload",
        f"{NOW} AS sent_at",
    )


def build_offer_messages(fares: DataFrame) -> DataFrame:
    """Serialize fares as raw messages. Requires ``msg_offset`` and ``msg_key`` columns."""
    return _build_messages(
        fares,
        _offer_field_exprs({name: name for name in CATEGORICAL_COLUMNS}),
        "msg_key",
    )


def build_envelope_messages(encoded_df: DataFrame) -> DataFrame:
    """Serialize offers as envelopes. Requires ``msg_offset`` and the category code columns."""
    row_number_expr = (
        _ANY_ROW_NUMBER if "row_number" in encoded_df.columns else "row_index"
    )
    sections = {
        RAW_SECTION: {name: name for name in CATEGORICAL_COLUMNS},
        ENCODED_SECTION: CODE_COLUMNS,
    }
    return _build_messages(
        encoded_df,
        {
            section: _struct_expr(_offer_field_exprs(exprs, row_number_expr))
            for section, exprs in sections.items()
        },
    )


def result_messages(predictions: DataFrame) -> DataFrame:
    """Serialize predictions as result messages for the monitor.

    The squared error is also written as ``metric_rmse``, the name that existing consumers read.
    """
    columns = ("true_value", "predicted_value", "sq_error", "airline")
    return _build_messages(
        predictions, {**{name: name for name in columns}, "metric_rmse": "sq_error"}
    )


def metric_messages(predictions: DataFrame) -> DataFrame:
    """Build metric messages whose ``MSE`` field holds the squared error of a single prediction."""
    return _build_messages(predictions, {"MSE": "sq_error"})
