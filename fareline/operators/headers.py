"""Header-based CSV parsing and column type inference."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from fareline.functions.csv_fields import (
    INFERRED_TYPES,
    field_count,
    is_blank,
    narrowest_type,
    positional_names,
    split_line,
)
from fareline.functions.names import quoted, string_array_literal
from fareline.operators.cleaning import IS_DATA_LINE
from fareline.operators.lookup import Lookup
from fareline.workspace import materialize_with_aggregates

# Default maximum columns per load, since the names are collected to the driver to build a schema.
COLUMN_LIMIT = 10_000


def parse_header_fields(first_lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the header fields (``file_name``, ``field_no``, ``column_name``) and maximum width.

    A blank header has no fields, and an unnamed field is named ``_c`` followed by its index.
    """
    headers_df, stats = materialize_with_aggregates(
        first_lines_df.filter(f"NOT {is_blank('line_text')}").selectExpr(
            "file_name", "line_text", f"{field_count('line_text')} AS width"
        ),
        {"width": "max(width)"},
    )
    positional_cols = positional_names(stats.get("width") or 1)
    fields_df = headers_df.selectExpr(
        "file_name", "width", split_line("line_text", positional_cols)
    ).selectExpr(
        "file_name",
        f"posexplode(slice(array({', '.join(positional_cols)}), 1, width)) AS (field_no, name)",
    )
    return fields_df.selectExpr(
        "file_name", "field_no", "coalesce(name, concat('_c', field_no)) AS column_name"
    ), len(positional_cols)


def infer_column_types(
    fields_df: DataFrame, data_df: DataFrame, num_fields: int
) -> DataFrame:
    """Add the narrowest compatible type and the non-null value count to each header field.

    ``data_df`` has ``file_name`` and ``num_fields`` positional string columns. All files are
    processed in a single pass.
    """
    type_aggregates = ", ".join(
        f"struct(max(nvl2({name}, {narrowest_type(name)}, NULL)) AS kind, count({name}) AS n)"
        for name in positional_names(num_fields)
    )
    types_df = (
        data_df.groupBy("file_name")
        .agg(expr(f"array({type_aggregates}) AS columns"))
        .selectExpr("file_name", "posexplode(columns) AS (field_no, judged)")
        .select("file_name", "field_no", "judged.*")
    )
    return fields_df.join(types_df, ["file_name", "field_no"], "left").selectExpr(
        *fields_df.columns,
        f"nvl2(kind, get({string_array_literal(INFERRED_TYPES)}, kind), 'string') AS inferred_type",
        "coalesce(n, 0) AS n_values",
    )


def resolve_column_names(
    fields_df: DataFrame, reserved: Sequence[str] = (), max_columns: int = COLUMN_LIMIT
) -> dict[str, str]:
    """Map each header name to a table column name, ordered by field position.

    Headers are case-sensitive but table columns are not, so a name that differs only in case from
    an earlier or ``reserved`` one gets a numeric suffix. Raises ``ValueError`` if there are more
    than ``max_columns`` names.
    """
    header_names_df = fields_df.groupBy("column_name").agg(
        F.min("field_no").alias("field_no")
    )
    sorted_fields = (
        header_names_df.orderBy("field_no", "column_name")
        .limit(max_columns + 1)
        .collect()
    )
    if len(sorted_fields) > max_columns:
        raise ValueError(f"the headers name more than {max_columns} different columns")
    used_names = {name.lower() for name in reserved}
    column_mapping = {}
    for name, _ in sorted_fields:
        candidates = itertools.chain(
            [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
        )
        available_names = (
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        column_mapping[name] = name if name in reserved else next(available_names)
        used_names.add(column_mapping[name].lower())
    return column_mapping


def parse_rows_by_header(
    lines_df: DataFrame,
    fields_df: DataFrame,
    num_fields: int,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Parse the data lines of the files in ``fields_df`` into one string column per header name.

    A column missing from a file's header is null for that file's rows. If a header contains
    duplicate names, the first occurrence is used.
    """
    field_indices = [
        F.min(when(col("column_name") == name, col("field_no")))
        for name in column_mapping
    ]
    layouts_df = fields_df.groupBy("file_name").agg(
        array(*field_indices).alias("places")
    )
    positional_cols = positional_names(num_fields)
    parsed_df = (
        Lookup.of(layouts_df, ["file_name"])
        .attach(lines_df.filter(IS_DATA_LINE))
        .filter("places IS NOT NULL")
        .selectExpr("places", split_line("line_text", positional_cols))
        .selectExpr("places", f"array({', '.join(positional_cols)}) AS cells")
    )
    return parsed_df.selectExpr(
        *(
            f"get(cells, places[{i}]) AS {quoted(name)}"
            for i, name in enumerate(column_mapping.values())
        )
    )
