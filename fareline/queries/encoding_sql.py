"""DuckDB reference SQL for the encoding queries."""

from fareline.queries import common_sql as common
from fareline.queries.common_sql import (
    documents,
    expand_template,
    frequency_codes,
    json_value,
)
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)

FREQUENCY_DICTIONARY = f"SELECT * FROM {frequency_codes('fares', CATEGORICAL_COLUMNS)}"

FREQUENCY_CODED_FARES = f"""
WITH codes AS MATERIALIZED {frequency_codes("fares", CATEGORICAL_COLUMNS)}
SELECT row_index, {expand_template(f"{common.INDEXED_FEATURE} AS #_indexed", CATEGORICAL_FEATURES)} FROM fares f
"""

PRICE_LABELS = f"""
SELECT row_index, price, code::DOUBLE AS label
FROM fares JOIN {frequency_codes("fares", ["price"])} ON category = price::VARCHAR
"""

FIRST_SEEN_CODED_FARES = f"""
WITH codes AS MATERIALIZED {common.first_seen_codes("fares", "row_index")}
SELECT row_index, {expand_template(f"{common.CODE_LOOKUP} AS #_code", CATEGORICAL_COLUMNS)},
    CASE WHEN isfinite(duration) THEN duration END AS duration, days_left, price
FROM fares f
"""

SCALED_MEASURES = f"""
SELECT row_index, {expand_template(f"{common.scaled_column_expr('fares')} AS #_scaled", NUMERIC_FEATURES)} FROM fares f
"""

FEATURE_VECTORS = f"""
SELECT msg_offset, [coalesce(x, 'NaN'::DOUBLE) FOR x IN numbers] AS features,
    (10 - list_count(numbers))::INTEGER AS n_missing, price
FROM (
    SELECT msg_offset, [{expand_template(json_value("number", "transformed", "#"), FEATURES)}] AS numbers,
        {json_value("number", "transformed", "price")} AS price
    FROM {documents("encoded_messages")} WHERE doc IS NOT NULL)
"""

TRAIN_FITTED_FEATURES = f"""
WITH {common.VALID_FARES_CTE},
train AS MATERIALIZED (SELECT * FROM usable WHERE {common.BUCKET} < 75),
codes AS MATERIALIZED {frequency_codes("train", CATEGORICAL_COLUMNS)}
SELECT row_index, price, {common.BUCKET} < 75 AS is_train,
    {common.feature_list("train")} AS features
FROM usable f
"""

MERGED_DICTIONARY = f"""
WITH {common.OFFERS_CTE}
SELECT column_name, category, code, false AS is_new FROM saved_codes
UNION ALL
SELECT column_name, category,
    (SELECT coalesce(max(code), -1) FROM saved_codes s WHERE s.column_name = seen.column_name)
        + row_number() OVER (PARTITION BY column_name ORDER BY first_offset),
    true
FROM {common.first_seen_codes("offers", "msg_offset")} seen
ANTI JOIN saved_codes USING (column_name, category)
"""

_CATEGORY_CODE_PAIRS = f"""
SELECT '#' AS column_name, {json_value("text", "not_transformed", "#")} AS category,
    {json_value("integer", "transformed", "#")} AS code, msg_offset
FROM {documents("encoded_messages")}"""

CODE_CONFLICTS = f"""
SELECT column_name, category, code, count(*) AS n, min(msg_offset) AS first_offset,
    count(*) OVER (PARTITION BY column_name, category) AS n_codes,
    count(*) OVER (PARTITION BY column_name, code) AS n_categories
FROM ({expand_template(_CATEGORY_CODE_PAIRS, CATEGORICAL_COLUMNS, " UNION ALL ")})
WHERE category IS NOT NULL AND code IS NOT NULL
GROUP BY column_name, category, code
QUALIFY n_codes > 1 OR n_categories > 1
"""

CODE_SHIFTS = f"""
WITH {common.CSV_ROWS_CTE},
extended AS MATERIALIZED (
    {expand_template(f"SELECT {', '.join(CATEGORICAL_COLUMNS)} FROM #", ["fares", "raw"], " UNION ALL ")})
SELECT column_name, category, coalesce(before.n, 0) AS old_n, after.n AS new_n,
    before.code AS old_code, after.code AS new_code
FROM {frequency_codes("extended", CATEGORICAL_COLUMNS)} after
LEFT JOIN {frequency_codes("fares", CATEGORICAL_COLUMNS)} before USING (column_name, category)
WHERE before.code IS DISTINCT FROM after.code
"""

HASH_SPLIT = (
    f"SELECT row_index, {common.BUCKET} AS bucket, bucket < 75 AS is_train FROM fares"
)
