"""DuckDB reference SQL for the regression queries that do not need a matrix solver."""

from fareline.queries import common_sql as common
from fareline.queries.common_sql import expand_template
from fareline.schema import (
    CATEGORICAL_COLUMNS,
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    NUMERIC_COLUMNS,
)

_LINEAR_FIT_TEMPLATE = """
SELECT '#' AS feature, n, slope, intercept,
    (SELECT avg(pow(intercept + slope * # - price, 2)) FROM fares WHERE isfinite(#)) AS mse,
    (SELECT avg(abs(intercept + slope * # - price)) FROM fares WHERE isfinite(#)) AS mae
FROM (
    SELECT count(*) AS n,
        CASE WHEN min(#) < max(#) THEN regr_slope(price, #) END AS slope,
        CASE WHEN min(#) < max(#) THEN regr_intercept(price, #) END AS intercept
    FROM fares WHERE price IS NOT NULL AND isfinite(#))"""

STRAIGHT_LINES = expand_template(_LINEAR_FIT_TEMPLATE, NUMERIC_FEATURES, " UNION ALL ")

SUMS_OF_PRODUCTS = f"""
WITH {common.VALID_FARES_CTE},
codes AS MATERIALIZED {common.frequency_codes("usable", CATEGORICAL_COLUMNS)},
vectors AS (
    SELECT [1, {expand_template(common.INDEXED_FEATURE, CATEGORICAL_FEATURES)}, {expand_template("#", NUMERIC_COLUMNS)}] AS v
    FROM usable f),
terms AS (SELECT unnest(range(1, 13)) AS place, unnest({["one", *FEATURES, "price"]}) AS name)
SELECT a.name AS term_a, b.name AS term_b, coalesce(sum(v[a.place] * v[b.place]), 0) AS total
FROM terms a JOIN terms b ON a.place <= b.place LEFT JOIN vectors ON true
GROUP BY ALL
"""

RUNNING_LINE = f"""
SELECT row_index, count(*) OVER w AS n, price, {common.LINEAR_PREDICTION} AS prediction
FROM fares WHERE days_left IS NOT NULL AND price IS NOT NULL
WINDOW w AS (ORDER BY row_index)
"""

ROUTE_MODELS = """
WITH used AS (
    SELECT source_city, destination_city, "class", duration AS h, days_left AS d, price AS p
    FROM fares
    WHERE source_city || destination_city || "class" IS NOT NULL
        AND isfinite(duration + days_left + price)),
fits AS (
    SELECT source_city, destination_city, "class", count(*) AS n,
        CASE WHEN n >= 10 AND min(h) < max(h) AND min(d) < max(d) AND pow(corr(h, d), 2) <= 0.9999
            THEN var_pop(h) * var_pop(d) - pow(covar_pop(h, d), 2) END AS determinant,
        (covar_pop(h, p) * var_pop(d) - covar_pop(d, p) * covar_pop(h, d)) / determinant
            AS per_hour,
        (covar_pop(d, p) * var_pop(h) - covar_pop(h, p) * covar_pop(h, d)) / determinant AS per_day,
        avg(p) - per_hour * avg(h) - per_day * avg(d) AS intercept
    FROM used GROUP BY source_city, destination_city, "class")
SELECT source_city, destination_city, "class", n, intercept, per_hour, per_day,
    avg(abs(intercept + per_hour * h + per_day * d - p)) AS mae
FROM fits JOIN used USING (source_city, destination_city, "class")
GROUP BY ALL
"""
