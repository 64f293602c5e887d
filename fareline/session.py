"""SparkSession creation and default settings for the library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Encoding and parsing are CPU-bound, so even small files are worth splitting across cores. The
# low file open cost also keeps Spark from packing a directory's largest files into one task.
SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# These do not affect results; every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single micro-batch of the streaming application exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def get_format_settings(table_format: str | None) -> Mapping[str, str]:
    """Return the session startup settings required to read and write a table format."""
    return DELTA_SETTINGS if table_format == "delta" else {}


def build_session(
    app_name: str = "fareline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SCAN_SETTINGS)
    if is_local_session(spark):
        set_defaults(spark, get_local_mode_settings(spark))
    return spark


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core.

    With Spark's default of 200, a streaming query would have 200 state stores to commit.
    """
    return {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults as in ``set_defaults``, then unset them when the context exits."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
