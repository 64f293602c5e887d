"""Stage intermediate tables as Parquet in a directory shared by all executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from fareline.functions.names import quoted
from fareline.operators.lookup import ROW_OVERHEAD_BYTES
from fareline.session import temporary_defaults
from fareline.sources.files import CreatedPath
from fareline.workspace import new_folder, observe_aggregates, partition_count

# A staged table is broadcast only if its measured in-memory size is within this limit.
BROADCAST_BYTE_LIMIT = 48 * 1024 * 1024

# Limit Arrow batches by bytes, since a batch of 10,000 documents can be arbitrarily large.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}

# Small row groups let many tasks read a narrow table in parallel.
_WRITE_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

# Writing a table truncates its lineage, so upstream shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame that survives executor loss, with its measured size.

    Joining a staged table reshuffles both sides. This lets adaptive query execution split a skewed
    key across many tasks, which it cannot do directly after an aggregation.
    """

    rows: DataFrame
    n_rows: int
    size_bytes: int

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the lookup side of a join: broadcast if small, otherwise shuffled."""
        return (
            broadcast(self.rows)
            if self.size_bytes <= BROADCAST_BYTE_LIMIT
            else self.rows
        )


Stage = Callable[[DataFrame], Staged]


def stage(rows: DataFrame) -> Staged:
    """Stage a table whose files must be retained because a returned DataFrame reads them."""
    return _write(rows, new_folder(rows.sparkSession, "corpus"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose tables are deleted when the context exits."""
    scratch_dir = new_folder(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: _write(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        CreatedPath(spark, scratch_dir).remove()


def coalesce_to_source(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce shuffled rows to at most the partition count of their larger source's scan.

    The number of output files then depends on the data size rather than a session-wide setting.
    """
    return rows.coalesce(max(partition_count(source_df), 1))


def _write(rows: DataFrame, path: str) -> Staged:
    spark = rows.sparkSession
    agg_exprs = {
        "n_rows": "count(*)",
        "size_bytes": f"sum({_row_size_expr(rows.schema)})",
    }
    observed_df, observation = observe_aggregates(rows, agg_exprs)
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS | BATCH_SETTINGS):
        observed_df.write.options(**_WRITE_OPTIONS).parquet(path)
    metrics = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return Staged(staged_df, *(metrics.get(name) or 0 for name in agg_exprs))


def _row_size_expr(schema: StructType) -> str:
    """Build SQL estimating the memory a row of numbers, strings and their arrays uses in a join."""
    terms = [f"{ROW_OVERHEAD_BYTES + 8 * len(schema)}L"]
    for field in schema:
        dtype, name = field.dataType, quoted(field.name)
        if isinstance(getattr(dtype, "elementType", dtype), (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(string({name})), 0)")
        if isinstance(dtype, ArrayType):
            slots = (
                len(dtype.elementType) + 2
                if isinstance(dtype.elementType, StructType)
                else 1
            )
            terms.append(f"{8 * slots}L * coalesce(array_size({name}), 0)")
    return " + ".join(terms)
