"""DuckDB reference SQL for the CSV ingestion and lakehouse layer queries."""

from fareline.queries.common_sql import (
    CSV_ROWS_CTE,
    HAS_REQUIRED_FIELDS,
    VALID_FARES_CTE,
    expand_template,
    gold_features,
)
from fareline.schema import FARE_COLUMNS, NUMERIC_COLUMNS, RAW_COLUMNS

_RAW_SELECT_LIST = expand_template('"#"', RAW_COLUMNS)
_FARE_SELECT_LIST = expand_template('"#"', FARE_COLUMNS)
_MERGED_COLUMNS = (*RAW_COLUMNS, "currency", "seats_left")

INFERRED_TYPES = rf"""
WITH {CSV_ROWS_CTE},
cells AS (
    SELECT file_name, line_no, unnest(range(len(fields))) AS field_no, unnest(fields) AS text
    FROM split),
kinds AS (
    SELECT file_name, field_no, count(*) AS n, max(CASE
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL THEN 1
        WHEN regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(text, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
            THEN 3
        ELSE 4 END) AS kind
    FROM cells WHERE line_no != 1 AND text IS NOT NULL GROUP BY ALL)
SELECT file_name, field_no::INTEGER AS field_no, coalesce(text, '_c' || field_no) AS column_name,
    ['int', 'bigint', 'double', 'string'][coalesce(kind, 4)] AS inferred_type,
    coalesce(n, 0) AS n_values
FROM cells LEFT JOIN kinds USING (file_name, field_no)
WHERE line_no = 1
"""

TYPED_ROWS = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, {_FARE_SELECT_LIST},
    (texts._c0 IS NOT NULL AND row_index IS NULL)::INTEGER
        + {expand_template("(texts.# IS NOT NULL AND # IS NULL)::INTEGER", NUMERIC_COLUMNS, " + ")} AS n_unreadable
FROM typed
"""

BRONZE_TABLE = f"WITH {CSV_ROWS_CTE} SELECT {_RAW_SELECT_LIST} FROM raw"

SILVER_TABLE = f"{BRONZE_TABLE} WHERE {HAS_REQUIRED_FIELDS}"

DELIVERED_TEXT = f"WITH {CSV_ROWS_CTE} SELECT file_name, {_RAW_SELECT_LIST} FROM raw"

INGESTED_SILVER = f"{DELIVERED_TEXT} WHERE {HAS_REQUIRED_FIELDS}"

FARES_WITH_REQUIRED_FIELDS = f"SELECT * FROM fares WHERE {HAS_REQUIRED_FIELDS}"

GOLD_FARES = f"WITH {VALID_FARES_CTE}, {gold_features('usable')}"

MERGED_LAYER = f"""
WITH {CSV_ROWS_CTE},
headers AS (
    SELECT file_name, [coalesce(fields[1], '_c0')] || fields[2:] AS names
    FROM split WHERE line_no = 1)
SELECT {expand_template('''fields[list_position(names, '#')] AS "#"''', _MERGED_COLUMNS)}
FROM split JOIN headers USING (file_name)
WHERE line_no != 1 AND list_position(names, 'currency') IS NULL
"""

REJECTED_LINES = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, line_no, texts.line_text AS line_text,
    CASE WHEN in_silver THEN 'gold' ELSE 'silver' END AS layer,
    CASE
        WHEN texts.days_left IS NULL THEN 'days_left'
        WHEN destination_city IS NULL THEN 'destination_city'
        WHEN flight IS NULL THEN 'flight'
        {expand_template("WHEN # IS NULL THEN '#'", NUMERIC_COLUMNS, " ")} END AS failed_column
FROM typed WHERE failed_column IS NOT NULL
"""

LAYER_COUNTS = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, count(*) AS n_lines, count(in_silver) AS n_bronze,
    count(*) FILTER (in_silver) AS n_silver,
    count(duration + days_left + price) FILTER (in_silver) AS n_gold
FROM fare_csv_lines LEFT JOIN typed USING (file_name, line_no)
GROUP BY file_name
"""

CURRENT_FARES = f"""
WITH {CSV_ROWS_CTE}
SELECT {_FARE_SELECT_LIST}, file_name, line_no
FROM typed WHERE in_silver AND row_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY file_name DESC, line_no DESC) = 1
"""
