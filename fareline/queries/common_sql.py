"""Shared DuckDB SQL fragments for CSV and JSON parsing and categorical encoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CATEGORICAL_FEATURES,
    JSON_ROW_NUMBER,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``#`` in the template and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def _parse_numeric_expr(column: str, sql_type: str) -> str:
    numeric_text = (
        f"trim({column}, ' ')"
        if sql_type == "DOUBLE"
        else f"split_part(trim({column}, ' '), '.', 1)"
    )
    is_decimal = rf"regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({numeric_text} AS {sql_type})) THEN {numeric_text}::{sql_type} END"


def json_value(value_type: str, *path: str) -> str:
    """Build an expression that extracts a JSON path from ``doc``, or null on a type mismatch.

    ``value_type`` is ``text``, ``number`` (finite values only) or ``integer``.
    """
    json_args = "doc, '$" + "".join(f'."{name}"' for name in path) + "'"
    if value_type == "text":
        return f"CASE WHEN json_type({json_args}) = 'VARCHAR' THEN json_extract_string({json_args}) END"
    double_expr = f"TRY_CAST(json_extract_string({json_args}) AS DOUBLE)"
    is_finite_number = f"json_type({json_args}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({double_expr})"
    if value_type == "number":
        return f"CASE WHEN {is_finite_number} THEN {double_expr} END"
    bigint_expr = f"TRY_CAST(json_extract_string({json_args}) AS BIGINT)"
    return f"CASE WHEN {is_finite_number} AND {double_expr} = floor({double_expr}) THEN {bigint_expr} END"


def documents(table: str) -> str:
    """Build a subquery that adds ``doc``: the message payload if it is a JSON object, else null."""
    is_object = (
        "json_valid(payload) AND starts_with(ltrim(payload, E' \\t\\r\\n'), '{')"
    )
    return f"(SELECT *, CASE WHEN {is_object} THEN payload END AS doc FROM {table})"


def unpivot_columns(table: str, columns: Iterable[str], *id_columns: str) -> str:
    """Build a subquery that unpivots columns into ``column_name`` and a string ``category``."""
    select_clause = ", ".join(
        ["SELECT '#' AS column_name", '"#"::VARCHAR AS category', *id_columns]
    )
    return (
        "("
        + expand_template(f"{select_clause} FROM {table}", columns, " UNION ALL ")
        + ")"
    )


def frequency_codes(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that assigns category codes by descending frequency.

    Output columns: ``column_name``, ``category``, ``n`` and ``code``.
    """
    return f"""(
        SELECT column_name, category, count(*) AS n,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1
                AS code
        FROM {unpivot_columns(table, columns)} WHERE category IS NOT NULL GROUP BY column_name, category)"""


def first_seen_codes(table: str, order_column: str) -> str:
    """Build a subquery that assigns category codes in first-seen order.

    Output columns: ``column_name``, ``category``, ``code`` and ``first_offset``.
    """
    return f"""(
        SELECT column_name, category,
            row_number() OVER (PARTITION BY column_name ORDER BY min({order_column})) - 1 AS code,
            min({order_column}) AS first_offset
        FROM {unpivot_columns(table, CATEGORICAL_COLUMNS, order_column)} WHERE category IS NOT NULL
        GROUP BY column_name, category)"""


# Correlated subquery that looks up column ``#`` of the outer table ``f`` in ``codes``.
CODE_LOOKUP = (
    """(SELECT code FROM codes WHERE column_name = '#' AND category = f."#"::VARCHAR)"""
)
INDEXED_FEATURE = f"coalesce({CODE_LOOKUP}, (SELECT count(*) FROM codes WHERE column_name = '#'))::DOUBLE"


def scaled_column_expr(table: str) -> str:
    """Build a template that divides ``f.#`` by that column's standard deviation in ``table``."""
    stddev_expr = f"""(SELECT CASE WHEN min(#) < max(#) THEN stddev_samp(#) END
        FROM {table} WHERE isfinite(#))"""
    return f"CASE WHEN isfinite(f.#) THEN coalesce(f.# / {stddev_expr}, 0) END"


def feature_list(table: str) -> str:
    """Build the ten-feature list for a row of ``f``, using standard deviations from ``table``."""
    return f"[{expand_template(INDEXED_FEATURE, CATEGORICAL_FEATURES)}, {expand_template(scaled_column_expr(table), NUMERIC_FEATURES)}]"


def gold_features(fares_table: str) -> str:
    """Build the final CTE and ``SELECT`` that encode, scale and assemble a table of valid fares."""
    return f"""
        codes AS MATERIALIZED {frequency_codes(fares_table, (*CATEGORICAL_FEATURES, "price"))}
        SELECT price,
            {expand_template(f"{INDEXED_FEATURE} AS #_indexed", CATEGORICAL_FEATURES)},
            {expand_template(f"{scaled_column_expr(fares_table)} AS #_scaled", NUMERIC_FEATURES)},
            {feature_list(fares_table)} AS features,
            {expand_template(INDEXED_FEATURE, ["price"])} AS label
        FROM {fares_table} f"""


def _select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(f'{expr} AS "{alias}"' for alias, expr in expressions.items())


BUCKET = "(('0x' || substr(md5(row_index::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER"

VALID_FARES_CTE = """usable AS (
    SELECT * FROM fares
    WHERE flight IS NOT NULL AND destination_city IS NOT NULL AND days_left IS NOT NULL
        AND price IS NOT NULL AND isfinite(duration))"""

HAS_REQUIRED_FIELDS = (
    "days_left IS NOT NULL AND destination_city IS NOT NULL AND flight IS NOT NULL"
)

# ``split`` tokenizes non-blank lines; ``raw`` and ``typed`` are data rows before and after casting.
CSV_ROWS_CTE = f"""split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM fare_csv_lines WHERE trim(line_text, ' ') != ''),
raw AS (
    SELECT file_name, line_no, line_text,
        {_select_list({name: f"fields[{position}]" for position, name in enumerate(RAW_COLUMNS, 1)})}
    FROM split WHERE line_no != 1),
typed AS (
    SELECT file_name, line_no, raw AS texts, {_parse_numeric_expr("_c0", "BIGINT")} AS row_index,
        {expand_template('"#"', CATEGORICAL_COLUMNS)},
        {_parse_numeric_expr("duration", "DOUBLE")} AS duration,
        {_parse_numeric_expr("days_left", "INTEGER")} AS days_left,
        {_parse_numeric_expr("price", "INTEGER")} AS price,
        {HAS_REQUIRED_FIELDS.replace("days_left", "raw.days_left")} AS in_silver
    FROM raw)"""

OFFERS_CTE = f"""offers AS MATERIALIZED (
    SELECT msg_offset, msg_key, sent_at, {json_value("integer", JSON_ROW_NUMBER)} AS row_index,
        {_select_list({name: json_value("text", name) for name in CATEGORICAL_COLUMNS})},
        {_select_list({name: json_value("number", name) for name in NUMERIC_COLUMNS})}
    FROM {documents("fare_messages")} WHERE doc IS NOT NULL)"""

RESULTS_CTE = f"""results AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY msg_offset) AS seq_no,
        predicted_value - true_value AS error
    FROM (
        SELECT msg_offset, sent_at, {json_value("text", "airline")} AS airline,
            {json_value("number", "true_value")} AS true_value,
            {json_value("number", "predicted_value")} AS predicted_value
        FROM {documents("result_messages")})
    WHERE true_value IS NOT NULL AND predicted_value IS NOT NULL)"""

METRICS_CTE = f"""metrics AS MATERIALIZED (
    SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS seq_no, sq_error
    FROM (
        SELECT msg_offset, {json_value("number", "MSE")} AS sq_error
        FROM {documents("metric_messages")})
    WHERE sq_error IS NOT NULL)"""

# ``logs`` parses the log lines; ``runs`` keeps those with both elapsed time and memory usage.
LOG_RUNS_CTE = r"""logs AS (
    SELECT file_name[:-5] AS config, line_no,
        TRY_CAST(regexp_extract(line_text, 'Time: ([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS time_seconds,
        TRY_CAST(regexp_extract(line_text, 'RAM: ([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS ram_mb
    FROM run_log_lines WHERE ends_with(file_name, '.txt')),
runs AS (SELECT * FROM logs WHERE time_seconds IS NOT NULL AND ram_mb IS NOT NULL)"""

BANDWIDTH = "CASE WHEN min(#) < max(#) THEN stddev_samp(#) * pow(count(#), -0.2) END"

# Each row's prediction from a linear regression of price on days_left over the window ``w``.
LINEAR_PREDICTION = """CASE WHEN min(days_left) OVER w < max(days_left) OVER w
    THEN avg(price) OVER w
        + regr_slope(price, days_left) OVER w * (days_left - avg(days_left) OVER w)
    ELSE avg(price) OVER w END"""


def histogram(table: str, group_key: str, value_column: str) -> str:
    """Build a subquery that computes a 15-bin histogram per group.

    Output columns: ``key``, ``bin_no``, ``lower_edge``, ``upper_edge`` and ``n``.
    """
    padding = f"CASE WHEN min({value_column}) = max({value_column}) THEN 0.5 ELSE 0 END"
    return f"""(
        WITH ranges AS (
            SELECT {group_key} AS key, min({value_column})::DOUBLE - {padding} AS low,
                max({value_column})::DOUBLE + {padding} AS high
            FROM {table} GROUP BY 1),
        counts AS (
            SELECT key, least(floor(15 * ({value_column} - low) / (high - low)), 14) AS bin_no,
                count(*) AS n
            FROM {table} JOIN ranges ON key = {group_key} GROUP BY ALL)
        SELECT key, bin_no::INTEGER AS bin_no, low + (high - low) * bin_no / 15 AS lower_edge,
            low + (high - low) * (bin_no + 1) / 15 AS upper_edge, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(15)) AS bin_no FROM ranges)
        LEFT JOIN counts USING (key, bin_no))"""
