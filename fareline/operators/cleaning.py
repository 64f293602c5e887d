"""Parse, cast and validate raw fare data, and report why rows are rejected at each step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareline.functions.csv_fields import is_blank, split_line
from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import is_finite, parse_number
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CSV_ROW_NUMBER,
    FARE_TYPES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_FIELDS,
)

IS_DATA_LINE = f"(line_no != 1 AND NOT {is_blank('line_text')})"

_HAS_VALID_NUMERICS = " AND ".join(is_finite(name) for name in NUMERIC_COLUMNS)

# Maps each typed numeric column to its raw source column.
_NUMERIC_SOURCE_COLUMNS = {
    "row_index": CSV_ROW_NUMBER,
    **{name: name for name in NUMERIC_COLUMNS},
}


def _parse_numeric_expr(name: str) -> str:
    return parse_number(_NUMERIC_SOURCE_COLUMNS[name], FARE_TYPES[name])


def _first_null_column_expr(column_exprs: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {sql} IS NULL THEN '{name}'" for name, sql in column_exprs.items()
    )
    return f"CASE {cases} END"


# Names of a raw row's first null required field and first null or unparseable numeric field.
FIRST_MISSING_FIELD = _first_null_column_expr({name: name for name in REQUIRED_FIELDS})
FIRST_MISSING_NUMERIC = _first_null_column_expr(
    {name: _parse_numeric_expr(name) for name in NUMERIC_COLUMNS}
)

# Number of numeric fields in a raw row that are non-null but fail to parse.
PARSE_ERROR_COUNT = " + ".join(
    f"int({source} IS NOT NULL AND {_parse_numeric_expr(name)} IS NULL)"
    for name, source in _NUMERIC_SOURCE_COLUMNS.items()
)


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header and blank lines, and add the first twelve CSV fields as string columns."""
    return lines_df.filter(IS_DATA_LINE).selectExpr(
        "*", split_line("line_text", RAW_COLUMNS)
    )


def cast_fares(
    raw_df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Cast raw rows to the fare schema; unparseable numbers become null.

    ``before`` and ``after`` are extra SQL expressions over the raw row, selected before and after
    the fare columns.
    """
    row_index_expr, *numeric_exprs = (
        f"{_parse_numeric_expr(name)} AS {name}" for name in _NUMERIC_SOURCE_COLUMNS
    )
    return raw_df.selectExpr(
        *before, row_index_expr, *CATEGORICAL_COLUMNS, *numeric_exprs, *after
    )


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Unlike ``dropna``, this supports predicate pushdown.
    """
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns or df.columns)
    )


def filter_required_fields(df: DataFrame) -> DataFrame:
    """Keep rows that have all required fields. Only null counts as missing."""
    return drop_nulls(df, REQUIRED_FIELDS)


def filter_valid_numerics(fares_df: DataFrame) -> DataFrame:
    """Keep typed fares whose duration, days left and price are non-null and finite."""
    return fares_df.filter(_HAS_VALID_NUMERICS)


def filter_invalid_numerics(fares_df: DataFrame) -> DataFrame:
    """Return the typed fares that ``filter_valid_numerics`` drops."""
    return fares_df.filter(f"({_HAS_VALID_NUMERICS}) IS NOT TRUE")


def get_numeric_rejects(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with null or unparseable numerics, naming the first in ``failed_column``."""
    flagged_df = raw_df.withColumn("failed_column", expr(FIRST_MISSING_NUMERIC))
    return flagged_df.filter("failed_column IS NOT NULL")


def filter_valid_fares(fares_df: DataFrame) -> DataFrame:
    """Keep typed fares that are valid for training, i.e. those that qualify for the gold layer."""
    return filter_valid_numerics(filter_required_fields(fares_df))


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return data lines that fail validation, with the rejecting ``layer`` and failed column."""
    flagged_df = parse_csv_lines(lines_df).selectExpr(
        "file_name",
        "line_no",
        "line_text",
        f"IF({FIRST_MISSING_FIELD} IS NULL, 'gold', 'silver') AS layer",
        f"coalesce({FIRST_MISSING_FIELD}, {FIRST_MISSING_NUMERIC}) AS failed_column",
    )
    return flagged_df.filter("failed_column IS NOT NULL")


def count_rows_by_layer(lines_df: DataFrame) -> DataFrame:
    """Count each file's total lines and those that reach the bronze, silver and gold layers."""
    in_silver = f"{IS_DATA_LINE} AND {FIRST_MISSING_FIELD} IS NULL"
    count_exprs = {
        "n_lines": "count(*)",
        "n_bronze": f"count_if({IS_DATA_LINE})",
        "n_silver": f"count_if({in_silver})",
        "n_gold": f"count_if({in_silver} AND {FIRST_MISSING_NUMERIC} IS NULL)",
    }
    parsed_df = lines_df.selectExpr("*", split_line("line_text", RAW_COLUMNS))
    return parsed_df.groupBy("file_name").agg(*to_aliased_columns(count_exprs))
