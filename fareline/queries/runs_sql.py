"""DuckDB reference SQL for the queries on timing logs and run metrics."""

from fareline.queries.common_sql import BANDWIDTH, LOG_RUNS_CTE, expand_template

LOGGED_RUNS = f"WITH {LOG_RUNS_CTE} SELECT * FROM runs"

RUN_MEANS = f"""
WITH {LOG_RUNS_CTE}
SELECT config, count(time_seconds) AS n_runs,
    avg(time_seconds) AS mean_time, avg(ram_mb) AS mean_ram
FROM (SELECT DISTINCT config FROM logs) LEFT JOIN runs USING (config)
GROUP BY config
"""

DENSITY_CURVES = f"""
WITH {LOG_RUNS_CTE},
samples AS (
    SELECT config, 'Time' AS measure, time_seconds AS v FROM runs
    UNION ALL SELECT config, 'RAM', ram_mb FROM runs),
curves AS (
    SELECT config, measure, {expand_template(BANDWIDTH, ["v"])} AS h, min(v) AS low, max(v) AS high
    FROM samples GROUP BY config, measure),
points AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point_no FROM curves WHERE h IS NOT NULL))
SELECT config, measure, point_no::INTEGER AS point_no, x,
    CASE WHEN exact >= 1e-100 THEN exact ELSE 0 END AS density
FROM (
    SELECT config, measure, point_no, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS exact
    FROM points JOIN samples USING (config, measure) GROUP BY ALL)
"""

CONFIG_COMPARISON = f"""
WITH {LOG_RUNS_CTE},
means AS (
    SELECT config, count(*) AS n_runs, avg(time_seconds) AS mean_time, avg(ram_mb) AS mean_ram
    FROM runs WHERE regexp_full_match(config, 'nodes_[0-9]{{1,9}}_opt_(True|False)')
    GROUP BY config)
SELECT config, split_part(config, '_', 2)::INTEGER AS nodes, config LIKE '%True' AS optimized,
    n_runs, mean_time, mean_ram,
    (SELECT mean_time FROM means WHERE config = 'nodes_1_opt_False')
        / nullif(mean_time, 0) AS speedup,
    (row_number() OVER (ORDER BY round(mean_time, 9), config))::INTEGER AS time_rank,
    (row_number() OVER (ORDER BY round(mean_ram, 9), config))::INTEGER AS ram_rank
FROM means
"""

_LATEST_METRICS_CTE = """
reports AS (SELECT DISTINCT * FROM run_metrics WHERE isfinite(metric_value)),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY experiment, run_id, metric) AS n_reports FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY experiment, run_id, metric ORDER BY logged_at DESC, metric_value DESC) = 1)"""

CURRENT_METRICS = f"""
WITH {_LATEST_METRICS_CTE},
firsts AS (SELECT experiment, min(logged_at) AS first_report FROM reports GROUP BY experiment)
SELECT experiment, run_id, metric, metric_value, logged_at, n_reports,
    coalesce(created_at, first_report) AS experiment_created_at,
    created_at IS NULL AS is_new_experiment
FROM latest JOIN firsts USING (experiment) LEFT JOIN experiments USING (experiment)
"""

BEST_RUNS = f"""
WITH {_LATEST_METRICS_CTE},
scored AS (
    SELECT experiment, run_id, max(metric_value) FILTER (metric = 'MSE') AS mse,
        max(metric_value) FILTER (metric = 'MAE') AS mae
    FROM latest GROUP BY experiment, run_id HAVING mse IS NOT NULL)
SELECT experiment,
    (row_number() OVER (PARTITION BY experiment ORDER BY mse, run_id))::INTEGER AS run_rank,
    run_id, mse, mae, count(*) OVER (PARTITION BY experiment) AS n_runs
FROM scored QUALIFY run_rank <= 3
"""
