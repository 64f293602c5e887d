"""Timing logs: one file per cluster configuration, one line per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fareline.functions.names import to_aliased_columns
from fareline.functions.numbers import literal
from fareline.operators.density import scott_bandwidth_expr, compute_density_curves
from fareline.operators.running import rank_rows
from fareline.workspace import materialize_with_aggregates

LOG_SUFFIX = ".txt"

# Maps each metric's label in a log line to its column name.
METRIC_COLUMNS = {"Time": "time_seconds", "RAM": "ram_mb"}

_CONFIG_NAME_PATTERN = r"\Anodes_([0-9]{1,9})_opt_(True|False)\z"


def format_config_name(num_nodes: int, optimized: bool) -> str:
    """Return the configuration name, which is also the stem of its log file name."""
    return f"nodes_{num_nodes}_opt_{optimized}"


def format_log_line(seconds: float, megabytes: float) -> str:
    """Format the log line for one run."""
    return f"Time: {seconds:.6f} seconds, RAM: {megabytes:.6f} Mb."


def parse_log_entries(lines_df: DataFrame) -> DataFrame:
    """Add ``config`` and the metric columns to log lines; metrics are null unless both parse."""
    metric_exprs = {
        name: rf"try_cast(regexp_extract(line_text, r'{label}: ([0-9]+\.[0-9]+)') AS double)"
        for label, name in METRIC_COLUMNS.items()
    }
    entries_df = lines_df.filter(col("file_name").endswith(LOG_SUFFIX)).selectExpr(
        "*",
        f"left(file_name, length(file_name) - {len(LOG_SUFFIX)}) AS config",
        f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in metric_exprs.items())})))",
    )
    is_run = expr(" AND ".join(f"{name} IS NOT NULL" for name in metric_exprs))
    return entries_df.withColumns(
        {name: when(is_run, col(name)) for name in metric_exprs}
    )


def runs(entries_df: DataFrame) -> DataFrame:
    """Return the log entries that record a run."""
    return entries_df.filter("time_seconds IS NOT NULL")


def compute_config_means(entries_df: DataFrame) -> DataFrame:
    """Compute the run count, mean time and memory, and KDE bandwidths per configuration."""
    aggregates = {
        "n_runs": "count(time_seconds)",
        "mean_time": "avg(time_seconds)",
        "mean_ram": "avg(ram_mb)",
        "time_bandwidth": scott_bandwidth_expr("time_seconds"),
        "ram_bandwidth": scott_bandwidth_expr("ram_mb"),
    }
    return entries_df.groupBy("config").agg(*to_aliased_columns(aggregates))


def compute_config_densities(entries_df: DataFrame) -> DataFrame:
    """Compute a density curve per configuration and metric; ``measure`` holds the metric label."""
    stack_args = ", ".join(
        f"'{label}', {name}" for label, name in METRIC_COLUMNS.items()
    )
    unpivoted_df = runs(entries_df).selectExpr(
        "config", f"stack({len(METRIC_COLUMNS)}, {stack_args}) AS (measure, value)"
    )
    return compute_density_curves(unpivoted_df, "value", ["config", "measure"])


def compare_configs(
    entries_df: DataFrame, baseline: str = format_config_name(1, False)
) -> DataFrame:
    """Rank configurations by mean time and memory, and compute their speedup over ``baseline``.

    Logs that do not match the configuration name pattern are ignored.
    """
    runs_df = runs(entries_df.filter(col("config").rlike(_CONFIG_NAME_PATTERN)))
    means_df, stats = materialize_with_aggregates(
        compute_config_means(runs_df).select(
            "config", "n_runs", "mean_time", "mean_ram"
        ),
        {
            "n": "count(*)",
            "baseline": f"max(IF(config = '{baseline}', mean_time, NULL))",
        },
    )
    for rank_col, mean_col in (("time_rank", "mean_time"), ("ram_rank", "mean_ram")):
        # Round so that equal means tie regardless of floating-point summation order.
        order_by = [F.round(mean_col, 9), "config"]
        means_df = rank_rows(means_df, order_by, rank_col, [], stats["n"])
    return means_df.selectExpr(
        "config",
        f"int(regexp_extract(config, r'{_CONFIG_NAME_PATTERN}', 1)) AS nodes",
        "endswith(config, 'True') AS optimized",
        "n_runs",
        "mean_time",
        "mean_ram",
        f"try_divide({literal(stats['baseline'])}, mean_time) AS speedup",
        "int(time_rank) AS time_rank",
        "int(ram_rank) AS ram_rank",
    )
