"""Path-based tables with overwrite, append or snapshot write semantics."""

from __future__ import annotations

import uuid
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.functions.names import quoted
from fareline.sources import files
from fareline.workspace import observe_aggregates, create_local_df

# Staged output is committed by a rename, so it does not need a _SUCCESS marker.
_STAGING_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class SchemaConflictError(ValueError):
    """Raised when a load would change the type of an existing column."""


def overwrite_table(
    df: DataFrame, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite a table with schema merging, and return the table as read back.

    Existing columns missing from ``df`` are kept and filled with nulls, and new columns are added
    after them. Column type changes are rejected before any write, and a failed load leaves the
    table unchanged. As elsewhere in Spark, column names are case-insensitive.
    """
    spark = df.sparkSession
    table_exists = not files.is_empty(spark, path)
    if table_exists:
        existing_df = spark.read.format(table_format).load(path)
        canonical_names = {name.lower(): name for name in existing_df.columns}
        df = df.toDF(*(canonical_names.get(name.lower(), name) for name in df.columns))
        _validate_column_types(dict(existing_df.dtypes), dict(df.dtypes), path)
        missing_fields = [
            field for field in existing_df.schema if field.name not in df.columns
        ]
        df = df.select(
            "*", *(lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
        )
        df = df.select(*map(quoted, dict.fromkeys([*existing_df.columns, *df.columns])))
    if table_exists and table_format == "parquet":
        _overwrite_via_staging(df, path)
    else:
        df.write.format(table_format).option("mergeSchema", "true").mode(
            "overwrite"
        ).save(path)
    if table_format == "parquet":
        return spark.read.schema(df.schema).parquet(path)
    return spark.read.format(table_format).load(path)


def _overwrite_via_staging(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table via staging, since Spark deletes the old data before writing.

    Once the rows are staged, the table is overwritten with a schema-only file and the staged files
    are moved in. If that is interrupted, the remaining files are still in the staging folder.
    """
    spark = df.sparkSession
    staging_path = files.make_staging_path(path)
    staged_output = write_if_absent(df, staging_path, keep_empty=True)
    spark.read.parquet(staging_path).limit(0).write.mode("overwrite").parquet(path)
    (schema_only_file,) = files.list_visible_children(spark, path)
    for name in files.list_visible_children(spark, staging_path):
        files.move(spark, f"{staging_path}/{name}", f"{path}/{name}")
    files.CreatedPath(spark, f"{path}/{schema_only_file}").remove()
    staged_output.remove()


def _validate_column_types(
    existing_types: dict[str, str], new_types: dict[str, str], path: str
) -> None:
    conflicts = [
        f"{name} from {dtype} to {new_types[name]}"
        for name, dtype in existing_types.items()
        if new_types.get(name, dtype) != dtype
    ]
    if conflicts:
        raise SchemaConflictError(
            f"{path}: the load would change {', '.join(conflicts)}"
        )


def write_if_absent(
    df: DataFrame, path: str, keep_empty: bool = False
) -> files.CreatedPath | None:
    """Atomically write a Parquet folder if absent. Skip empty output unless ``keep_empty``."""

    def write(staging_path: str) -> bool:
        observed_df, observation = observe_aggregates(df, {"n": "count(*)"})
        observed_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(staging_path)
        return keep_empty or bool(observation.get.get("n"))

    return files.create_if_absent(df.sparkSession, path, write)


class _DeclaredTable:
    """A Parquet table with an explicit schema, which reads as empty until the first write."""

    def __init__(self, path: str, schema: str) -> None:
        self.path = path.rstrip("/")
        self.schema = schema

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether nothing has been written yet."""
        return files.is_empty(spark, self.path)

    def _declared(self, df: DataFrame) -> DataFrame:
        columns = (column.split() for column in self.schema.split(", "))
        return df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )

    def _read(self, spark: SparkSession, folder: str | None) -> DataFrame:
        if folder is None or not files.exists(spark, folder):
            return create_local_df(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(folder)
        )


class AppendTable(_DeclaredTable):
    """An append-only table of segments, each a write-once subfolder committed atomically."""

    def append(self, df: DataFrame, segment: str | None = None) -> DataFrame:
        """Append rows and return them as stored. Idempotent for a named segment."""
        folder = f"{self.path}/segment={segment or uuid.uuid4().hex}"
        write_if_absent(self._declared(df), folder)
        return self._read(df.sparkSession, folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the table."""
        return self._read(spark, self.path)


class VersionStore:
    """Manages numbered versions in a single folder.

    The latest few versions are retained because a replayed micro-batch restarts from the version
    before its own. Older versions are deleted if this process wrote them.
    """

    KEPT = 3

    def __init__(self, folder: str) -> None:
        self._folder = folder.rstrip("/")
        self._written: deque[files.CreatedPath] = deque()

    def path(self, version: int) -> str:
        """Return the path for a version."""
        return f"{self._folder}/version={version:012d}"

    def latest(self, spark: SparkSession, before: int | None = None) -> str | None:
        """Return the path of the latest version, optionally among those older than ``before``."""
        candidates = [
            version
            for version in self._numbers(spark)
            if before is None or version < before
        ]
        return self.path(max(candidates)) if candidates else None

    def following(self, spark: SparkSession) -> int:
        """Return the next version number."""
        return max(self._numbers(spark), default=-1) + 1

    def _numbers(self, spark: SparkSession) -> list[int]:
        return [
            int(name.split("=")[1])
            for name in files.list_visible_children(spark, self._folder)
        ]

    def add(self, version_path: files.CreatedPath | None) -> None:
        """Register a newly written version and delete the oldest beyond the retention limit."""
        if version_path:
            self._written.append(version_path)
        while len(self._written) > self.KEPT:
            self._written.popleft().remove()


class SnapshotTable(_DeclaredTable):
    """A table stored as full, versioned snapshots, so readers always see a complete version."""

    def __init__(self, path: str, schema: str) -> None:
        super().__init__(path, schema)
        self._versions = VersionStore(self.path)

    def save(self, df: DataFrame, version: int | None = None) -> None:
        """Save a snapshot, by default as the next version. No-op if the version already exists."""
        if version is None:
            version = self._versions.following(df.sparkSession)
        folder = self._versions.path(version)
        self._versions.add(write_if_absent(self._declared(df), folder, keep_empty=True))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest version, optionally among those older than ``before``."""
        return self._read(spark, self._versions.latest(spark, before))


class CompactedTable(_DeclaredTable):
    """An auto-compacting table for frequent small appends, each followed by a read.

    Once it has ``SEGMENT_LIMIT`` segments, they are compacted into the first segment of the next
    version, so reads do not slow down in a long-running stream.
    """

    SEGMENT_LIMIT = 32

    def __init__(self, path: str, schema: str) -> None:
        super().__init__(path, schema)
        self._versions = VersionStore(self.path)

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether no rows have been appended yet."""
        return self._current(spark).is_empty(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows currently in the table."""
        return self._current(spark).read(spark)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows atomically and return them as stored."""
        spark = df.sparkSession
        if (
            len(files.list_visible_children(spark, self._current(spark).path))
            >= self.SEGMENT_LIMIT
        ):
            self._compact(spark)
        return self._current(spark).append(df)

    def _current(self, spark: SparkSession) -> AppendTable:
        return AppendTable(
            self._versions.latest(spark) or self._versions.path(0), self.schema
        )

    def _compact(self, spark: SparkSession) -> None:
        def write(staging_path: str) -> bool:
            write_if_absent(self.read(spark), f"{staging_path}/segment=compacted")
            return True

        next_version_path = self._versions.path(self._versions.following(spark))
        self._versions.add(files.create_if_absent(spark, next_version_path, write))
