"""DuckDB reference SQL for the deterministic batch jobs."""

from fareline.queries import common_sql as common
from fareline.queries.common_sql import expand_template

GOLD_TABLE = f"""
WITH {common.CSV_ROWS_CTE},
gold AS MATERIALIZED (
    SELECT * FROM typed WHERE in_silver AND duration + days_left + price IS NOT NULL),
{common.gold_features("gold")}
"""

CONFIG_MEANS = f"""
WITH {common.LOG_RUNS_CTE}
SELECT config, count(time_seconds) AS n_runs,
    avg(time_seconds) AS mean_time, avg(ram_mb) AS mean_ram,
    {expand_template(common.BANDWIDTH, ["time_seconds"])} AS time_bandwidth,
    {expand_template(common.BANDWIDTH, ["ram_mb"])} AS ram_bandwidth
FROM (SELECT DISTINCT config FROM logs) LEFT JOIN runs USING (config)
GROUP BY config
"""
