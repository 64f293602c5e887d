"""DuckDB reference SQL for the monitoring queries that have exact results."""

from fareline.queries.common_sql import (
    METRICS_CTE,
    OFFERS_CTE,
    RESULTS_CTE,
    unpivot_columns,
    expand_template,
    histogram,
)
from fareline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

ERROR_SUMMARY = f"""
WITH {RESULTS_CTE}
SELECT 'all' AS scope, '' AS airline, count(*) AS n,
    avg(error * error) AS mse, avg(abs(error)) AS mae
FROM results
UNION ALL
SELECT 'airline', airline, count(*), avg(error * error), avg(abs(error))
FROM results WHERE airline IS NOT NULL GROUP BY airline
"""

PREDICTION_SERIES = f"""
WITH {RESULTS_CTE}
SELECT msg_offset, seq_no, true_value, predicted_value,
    avg(abs(error)) OVER (ORDER BY msg_offset ROWS 99 PRECEDING) AS recent_mae
FROM results
"""

LARGEST_ERRORS = f"""
WITH {RESULTS_CTE}
SELECT (row_number() OVER (ORDER BY abs(error) DESC, msg_offset))::INTEGER AS error_rank,
    msg_offset, airline, true_value, predicted_value, abs(error) AS abs_error
FROM results QUALIFY error_rank <= 100
"""

AIRLINE_COUNTS = f"""
WITH {RESULTS_CTE} SELECT airline, count(*) AS n FROM results WHERE airline IS NOT NULL GROUP BY airline
"""

ERROR_OVERVIEW = f"""
WITH {METRICS_CTE}
SELECT (200 * (seq_no - 1) // (SELECT count(*) FROM metrics))::INTEGER AS point_no, count(*) AS n,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    min(sq_error) AS min_error, avg(sq_error) AS mean_error, max(sq_error) AS max_error
FROM metrics GROUP BY point_no
"""

PRICE_HISTOGRAMS = f"""
WITH priced AS (SELECT airline, price FROM fares WHERE airline IS NOT NULL AND price IS NOT NULL)
SELECT key AS airline, * EXCLUDE (key) FROM {histogram("priced", "airline", "price")}
"""

_VALUE_COUNTS = """
SELECT value, sum(1 - is_live) AS train, sum(is_live) AS live
FROM (SELECT "#" AS value, 0 AS is_live FROM fares UNION ALL SELECT "#", 1 FROM offers)"""

_CATEGORY_DISTANCE = f"""
SELECT '#' AS column_name, sum(train) AS n_train, sum(live) AS n_live, sum(gap) / 2 AS distance
FROM (
    SELECT *, abs(train / sum(train) OVER () - live / sum(live) OVER ()) AS gap
    FROM ({_VALUE_COUNTS} WHERE value IS NOT NULL GROUP BY value))"""

_NUMBER_DISTANCE = f"""
SELECT '#', sum(train), sum(live), max(gap)
FROM (
    SELECT *,
        abs(sum(train) OVER w / sum(train) OVER () - sum(live) OVER w / sum(live) OVER ()) AS gap
    FROM ({_VALUE_COUNTS} WHERE isfinite(value) GROUP BY value) WINDOW w AS (ORDER BY value))"""

DISTRIBUTION_DISTANCES = f"""
WITH {OFFERS_CTE}
SELECT column_name, coalesce(n_train, 0)::BIGINT AS n_train, coalesce(n_live, 0)::BIGINT AS n_live,
    CASE WHEN n_train > 0 AND n_live > 0 THEN distance END AS distance
FROM (
    {expand_template(_CATEGORY_DISTANCE, CATEGORICAL_COLUMNS, " UNION ALL ")}
    UNION ALL {expand_template(_NUMBER_DISTANCE, NUMERIC_COLUMNS, " UNION ALL ")})
"""

UNSEEN_RATES = f"""
WITH {OFFERS_CTE},
known AS (SELECT DISTINCT *, true AS is_known FROM {unpivot_columns("fares", CATEGORICAL_COLUMNS)})
SELECT column_name, count(category) AS n_values, count(msg_offset) - n_values AS n_missing,
    count(category) FILTER (is_known IS NULL) AS n_unseen,
    count(DISTINCT category) FILTER (is_known IS NULL) AS n_distinct_unseen,
    n_unseen / nullif(n_values, 0) AS unseen_share
FROM (SELECT unnest({list(CATEGORICAL_COLUMNS)}) AS column_name)
LEFT JOIN {unpivot_columns("offers", CATEGORICAL_COLUMNS, "msg_offset")} USING (column_name)
LEFT JOIN known USING (column_name, category)
GROUP BY column_name
"""
