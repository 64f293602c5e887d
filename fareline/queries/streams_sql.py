"""DuckDB reference SQL for the final output of streaming queries that need no matrix solver."""

from fareline.queries import common_sql as common
from fareline.queries.common_sql import (
    METRICS_CTE,
    OFFERS_CTE,
    RESULTS_CTE,
    documents,
    expand_template,
)
from fareline.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

_MESSAGES_CTE = f"""messages AS (
    SELECT 'raw_data' AS topic, * FROM {documents("fare_messages")}
    UNION ALL SELECT 'processing', * FROM {documents("encoded_messages")}
    UNION ALL SELECT 'model_results', * FROM {documents("result_messages")}
    UNION ALL SELECT 'metrics', * FROM {documents("metric_messages")})"""

TYPED_OFFERS = f"WITH {OFFERS_CTE} SELECT * FROM offers"

REJECTED_MESSAGES = f"""
WITH {_MESSAGES_CTE}
SELECT topic, msg_offset, msg_key, payload,
    CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM messages WHERE doc IS NULL AND topic IN ('raw_data', 'processing')
"""

CONSUMED_RANGES = """
SELECT 'earliest' AS start_from, count(*) AS n_messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM fare_messages
UNION ALL
SELECT 'latest', count(*), min(msg_offset), max(msg_offset) FROM fare_messages
WHERE 2 * msg_offset > (SELECT min(msg_offset) + max(msg_offset) FROM fare_messages)
"""

FIRST_SEEN_DICTIONARY = f"""
WITH {OFFERS_CTE} SELECT * FROM {common.first_seen_codes("offers", "msg_offset")}
"""

ENCODED_OFFERS = f"""
WITH {OFFERS_CTE}, codes AS MATERIALIZED {common.first_seen_codes("offers", "msg_offset")}
SELECT msg_offset, row_index, {expand_template('"#"', CATEGORICAL_COLUMNS)},
    {expand_template(f"{common.CODE_LOOKUP} AS #_code", CATEGORICAL_COLUMNS)}, {expand_template("#", NUMERIC_COLUMNS)}
FROM offers f
"""

FLIGHT_TRENDS = f"""
WITH {OFFERS_CTE}
SELECT msg_offset, flight, count(*) OVER w AS n, price AS true_value,
    {common.LINEAR_PREDICTION} AS predicted_value
FROM offers WHERE flight IS NOT NULL AND days_left IS NOT NULL AND price IS NOT NULL
WINDOW w AS (PARTITION BY flight ORDER BY msg_offset)
"""

MONITOR_PANELS = f"""
WITH {RESULTS_CTE}, {METRICS_CTE}
SELECT 'series' AS panel, msg_offset::VARCHAR AS item, seq_no AS n, true_value AS x,
    predicted_value AS y
FROM results
UNION ALL
SELECT 'last', msg_offset::VARCHAR, seq_no, true_value, predicted_value FROM results
WHERE seq_no > (SELECT count(*) - 5 FROM results)
UNION ALL
SELECT 'mse', msg_offset::VARCHAR, seq_no, sq_error, NULL FROM metrics
UNION ALL
SELECT 'airlines', airline, count(*), NULL, NULL FROM results WHERE airline IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'histogram', bin_no::VARCHAR, n, lower_edge, upper_edge
FROM {common.histogram("results", "'all'", "true_value")}
"""

LATEST_PREDICTIONS = f"""
WITH {RESULTS_CTE}
SELECT airline,
    (row_number() OVER (PARTITION BY airline ORDER BY msg_offset DESC))::INTEGER AS recency,
    msg_offset, true_value, predicted_value
FROM results WHERE airline IS NOT NULL QUALIFY recency <= 5
"""

ERROR_SERIES = f"""
WITH {METRICS_CTE} SELECT *, avg(sq_error) OVER (ORDER BY msg_offset) AS running_mse FROM metrics
"""

HOURLY_ERRORS = f"""
WITH {RESULTS_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n, avg(error) AS bias,
    avg(error * error) AS mse, avg(abs(error)) AS mae
FROM results GROUP BY ALL
"""

TOPIC_HEALTH = f"""
WITH {_MESSAGES_CTE}
SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
    count(*) - count(doc) AS n_malformed,
    count(*) - count(DISTINCT (msg_key, payload, sent_at)) AS n_retries
FROM messages GROUP BY ALL
"""
