"""Helpers for storing intermediate results so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.functions.names import to_aliased_columns
from fareline.session import is_local_session
from fareline.sources.files import CreatedPath, ensure_folder, exists, size_in_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parquet row groups are rarely smaller than this.
ROW_GROUP_BYTES = 4 * 1024 * 1024

_RUN_ID = uuid.uuid4().hex


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fareline-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory that is cleaned up when this run ends."""
    return f"{_get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_run_dir(spark: SparkSession) -> str:
    """Get or create this process's subdirectory of the shared directory; it is removed at exit."""
    run_dir = f"{get_shared_dir(spark)}/fareline-{_RUN_ID}"
    if not exists(spark, run_dir):
        ensure_folder(spark, run_dir)
        CreatedPath(spark, run_dir).remove_at_exit()
    return run_dir


def compute_aggregates(df: DataFrame, agg_exprs: Mapping[str, str]) -> dict[str, Any]:
    """Compute named SQL aggregates over all rows in a single pass."""
    return df.agg(*to_aliased_columns(agg_exprs)).collect()[0].asDict()


def observe_aggregates(
    df: DataFrame, agg_exprs: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach an observation so that an action on ``df`` also computes named SQL aggregates.

    Only an action's final stage counts each task exactly once, so no shuffle may follow.
    """
    observation = Observation()
    return df.observe(observation, *to_aliased_columns(agg_exprs)), observation


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it to the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, agg_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute named SQL aggregates over it in the same pass."""
    observed_df, observation = observe_aggregates(df, agg_exprs)
    return materialize(observed_df), observation.get


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, for repeated scans that each read only part of the data."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a freshly scanned DataFrame without running a job."""
    return df.rdd.getNumPartitions()


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a freshly scanned DataFrame would use at most half of the cores."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = partition_count(df)
    if num_cores < 2 * num_tasks <= 2 * num_cores:
        # Parquet splits only at row group boundaries, so most splits of a small file are empty.
        paths = [unquote(path) for path in df.inputFiles() if path.endswith(".parquet")]
        if 0 < 2 * len(paths) <= num_cores:
            num_tasks = sum(
                math.ceil(size_in_bytes(spark, path) / ROW_GROUP_BYTES)
                for path in paths
            )
    return 2 * num_tasks <= num_cores


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned DataFrame only if it has too few partitions for the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if is_underpartitioned(df) else df


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, e.g. coefficients; reading needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run a Spark action in a background thread; on exit, wait for it and raise if it failed."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
    future.result()
