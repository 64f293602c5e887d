"""SQL expressions for parsing standard CSV (one record per line) and inferring field types."""

from __future__ import annotations

# Standard CSV escapes a quote inside a quoted field by doubling it; backslashes are literal.
CSV_OPTIONS = {"quote": '"', "escape": '"'}

# Column types from narrowest to widest; a column takes the widest type among its values.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *\z"


def is_blank(line: str) -> str:
    """Build a predicate that is true if the line is null, empty or contains only spaces."""
    return f"(coalesce(trim({line}), '') = '')"


def positional_names(num_columns: int) -> list[str]:
    """Return the default positional column names: ``_c0``, ``_c1`` and so on."""
    return [f"_c{position}" for position in range(num_columns)]


def split_line(line: str, column_names: list[str] | tuple[str, ...]) -> str:
    """Build a generator expression that parses a CSV line into the given string columns.

    Empty and missing fields are null. Using a generator ensures each line is parsed only once,
    no matter how many filters reference its columns.
    """
    schema = ", ".join(f"{name} string" for name in column_names)
    options = ", ".join(f"'{key}', '{value}'" for key, value in CSV_OPTIONS.items())
    return f"inline(array(from_csv({line}, '{schema}', map({options}))))"


def field_count(line: str) -> str:
    """Build an expression for a line's field count: the number of unquoted commas plus one."""
    return f"""(regexp_count(regexp_replace({line}, '"[^"]*"', ''), ',') + 1)"""


def narrowest_type(text: str) -> str:
    """Build an expression for the ``INFERRED_TYPES`` index of the narrowest type fitting the text.

    Checking the first character identifies most non-numeric strings without a regex match.
    """
    return f"""CASE
        WHEN ascii({text}) > ascii('9') AND NOT startswith({text}, 'NaN') THEN 3
        WHEN {text} NOT RLIKE r'{_INTEGER_PATTERN}' THEN IF({text} RLIKE r'{_NUMBER_PATTERN}', 2, 3)
        WHEN try_cast({text} AS int) IS NOT NULL THEN 0
        WHEN try_cast({text} AS bigint) IS NOT NULL THEN 1
        ELSE 2 END"""
