"""Test strict JSON parsing against Python's parser. The malformed payloads are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fareline.functions.json_fields import Field, parse_payloads
from fareline.workspace import create_local_df
from tests import brute_force as brute
from tests.odd_tables import MALFORMED_PAYLOADS
from tests.support import collect_records

FIELDS = {
    "text": Field(("a",), "text"),
    "number": Field(("b c",), "number"),
    "integer": Field(("d", "a"), "integer"),
}

JSON_LIKE_STRINGS = [
    "NaN",
    "Infinity",
    "-Infinity",
    "INF",
    "true",
    "null",
    "12",
    "1e5",
    "[]",
    "{}",
    '"x"',
    "",
]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**63), 2**63 - 1),
    st.floats(-1e15, 1e15),
    st.sampled_from(
        [float("nan"), float("inf"), float("-inf"), 13.0, *JSON_LIKE_STRINGS]
    ),
    st.text(max_size=6),
)
keys = st.sampled_from(["a", "A", "b c", "d", "items", "closed", "flagged"])
values = st.recursive(
    scalars,
    lambda children: st.lists(children, max_size=2) | st.dictionaries(keys, children),
    max_leaves=6,
)
documents = st.one_of(st.dictionaries(keys, values), values).map(json.dumps)
corrupted_documents = st.builds(
    lambda text, index, noise, keep_suffix: text[:index]
    + noise
    + (text[index:] if keep_suffix else ""),
    documents,
    st.integers(0, 40),
    st.sampled_from(["", " ", ",", "}", "]", "'", "x", ",{}", "\t", "/**/"]),
    st.booleans(),
)


def expected_fields(payload):
    parsed = brute.parse_json_object(payload)
    if parsed is None:
        return None
    number = parsed.get("b c")
    nested = parsed["d"].get("a") if isinstance(parsed.get("d"), dict) else None
    is_int64 = (
        brute.is_number(nested) and nested == int(nested) and -(2**63) <= nested < 2**63
    )
    return {
        "text": brute.text(parsed, "a"),
        "number": float(number) if brute.is_number(number) else None,
        "integer": int(nested) if is_int64 else None,
    }


def assert_matches_python_parser(spark, payloads):
    messages_df = create_local_df(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    for row in collect_records(parse_payloads(messages_df, FIELDS)):
        fields = {name: row[name] for name in FIELDS} if row["is_object"] else None
        assert fields == expected_fields(row["payload"]), row["payload"]


def test_edge_cases_match_python_parser(spark):
    edge_cases = [
        '{"a": NaN, "b c": "NaN"}',
        '{"a": "NaN", "b c": "13"}',
        '{"b c": "x", "a": "kept", "d": {"a": 13.0}}',
        '{"b c": "x", "a": "cut off"',
        '{"d": {"a": 9007199254740993}}',
        '{"d": {"a": 2.5}, "A": "other case"}',
        '{"a": "first", "a": "last"}',
        '{"a": "\\u00e9\\n\\"", "b c": 1e999}',
        '{"a": "x",}',
        '{"b c": 01}',
        '{"b c": INF}',
        '{"b c": +Infinity}',
        '{"a": "INF +Infinity"}',
        '\n{"a": "' + "long" * 50_000 + '"}\r\n',
    ]
    assert_matches_python_parser(spark, [*edge_cases, *MALFORMED_PAYLOADS])


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(documents | corrupted_documents, min_size=80, max_size=80))
def test_arbitrary_and_corrupted_documents_match_python_parser(spark, payloads):
    assert_matches_python_parser(spark, payloads)
