"""Strict, typed field extraction from JSON payloads.

``from_json`` alone is too permissive for a message feed: it ignores trailing content after the
first value, coerces numbers and unquoted ``NaN`` to text in string fields, and does not distinguish
type mismatches from malformed JSON. ``parse_payloads`` parses every payload once and reparses only
the few for which the first result is ambiguous.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from fareline.functions.names import quoted
from fareline.functions.numbers import finite_or_null

_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'flagged',"
    " 'maxStringLen', '2147483647')"
)

# Wrap each payload in an array, followed by a sentinel. Both the array and the sentinel use a
# random key that payloads cannot predict, so the sentinel is the second element only if the
# payload is exactly one JSON value.
_SENTINEL_KEY = f"t{secrets.token_hex(12)}"
_WRAPPED_PAYLOAD = (
    f"""concat('{{"{_SENTINEL_KEY}":[', payload, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)

# Matches text that may be a non-string JSON value coerced into a string field.
_NON_STRING_PATTERN = r'\A([\[{"]|(true|false|NaN|[+-]?Infinity|-?[0-9][0-9.eE+-]*)\z)'
_NON_STRING_START_CODES = ", ".join(str(ord(char)) for char in '[{"tfNI+-0123456789')

# Unquoted infinity tokens that Spark's parser accepts but producers are not allowed to send.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+Infinity"
_JSON_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class Field:
    """A JSON field, defined by its exact key path and expected type."""

    path: tuple[str, ...]
    kind: Literal["text", "number", "integer"]

    def inside(self, parent_key: str) -> Field:
        """Return a copy of this field nested under ``parent_key``."""
        return Field((parent_key, *self.path), self.kind)


def parse_payloads(messages_df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Parse ``payload``, adding ``is_object`` and one column per field (batch or streaming).

    ``is_object`` is true if the payload is exactly one JSON object, allowing unquoted ``NaN`` and
    ``Infinity``; field values are undefined when it is false. A field that is missing, null,
    non-finite or of the wrong JSON type becomes null without affecting the other fields.
    """
    leaf_fields = [
        (field.path, "string" if field.kind == "text" else "double")
        for field in fields.values()
    ]
    # Use a generator so the optimizer does not inline the parse into every filter on its fields.
    parsed_df = messages_df.selectExpr(
        "*", f"explode(array({_from_json_expr(leaf_fields)})) AS _json"
    )
    return parsed_df.selectExpr(
        *map(quoted, messages_df.columns),
        f"{_is_object_expr()} AS is_object",
        *(
            f"{_field_value_expr(field)} AS {quoted(name)}"
            for name, field in fields.items()
        ),
    )


def _struct_type(leaf_fields: Sequence[tuple[tuple[str, ...], str]]) -> str:
    field_types = {}
    for (name, *subpath), dtype in leaf_fields:
        nested_fields = [
            (path[1:], leaf_type) for path, leaf_type in leaf_fields if path[0] == name
        ]
        field_types[name] = _struct_type(nested_fields) if subpath else dtype
    return (
        "struct<"
        + ",".join(f"{quoted(name)}:{dtype}" for name, dtype in field_types.items())
        + ">"
    )


def _from_json_expr(leaf_fields: Sequence[tuple[tuple[str, ...], str]]) -> str:
    element_type = _struct_type([*leaf_fields, ((_SENTINEL_KEY,), "boolean")])
    schema = f"{_SENTINEL_KEY} array<{element_type} >, flagged string"
    return f"from_json({_WRAPPED_PAYLOAD}, '{schema}', {_OPTIONS})"


def _field_path_expr(parsed_expr: str, path: tuple[str, ...]) -> str:
    return ".".join([f"get({parsed_expr}.{_SENTINEL_KEY}, 0)", *map(quoted, path)])


def _is_object_expr() -> str:
    return f"""CASE
        WHEN get(_json.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY} IS NOT TRUE THEN false
        WHEN get(_json.{_SENTINEL_KEY}, 0) IS NULL THEN false
        WHEN (contains(payload, 'INF') OR contains(payload, '+Infinity'))
            AND regexp_replace(payload, r'{_JSON_STRING_PATTERN}', '') RLIKE r'{_NONSTANDARD_INFINITY_PATTERN}'
            THEN false
        WHEN _json.flagged IS NULL THEN true
        ELSE {_from_json_expr([])}.flagged IS NULL END"""


def _field_value_expr(field: Field) -> str:
    value = _field_path_expr("_json", field.path)

    def reparse_as(dtype: str) -> str:
        return _field_path_expr(_from_json_expr([(field.path, dtype)]), field.path)

    if field.kind == "number":
        return finite_or_null(value)
    if field.kind == "integer":
        return f"""CASE
            WHEN abs({value}) >= {_MAX_EXACT_DOUBLE_INT} THEN {reparse_as("bigint")}
            WHEN {value} = rint({value}) THEN bigint({value}) END"""
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN ascii({value}) NOT IN ({_NON_STRING_START_CODES}) THEN {value}
        WHEN {value} NOT RLIKE r'{_NON_STRING_PATTERN}' THEN {value}
        WHEN schema_of_variant({reparse_as("variant")}) = 'STRING' THEN {value} END"""
