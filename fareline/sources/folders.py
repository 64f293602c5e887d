"""Read folders of input text files, and restore them from a table of their lines.

A large file may also be stored as part files in a ``parts_of=<URL-encoded name>`` subfolder.
Each line belongs to one part, and every part of a CSV file starts with the file's header. Readers
report the original file name.
"""

from __future__ import annotations

import posixpath
import warnings
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    url_encode,
)

from fareline.functions.csv_fields import is_blank, split_line
from fareline.operators.lookup import Lookup, row_bytes_expr
from fareline.operators.running import rank_rows
from fareline.schema import RAW_COLUMNS
from fareline.session import set_defaults, get_shuffle_partitions
from fareline.sources import files
from fareline.workspace import materialize_with_aggregates, new_folder, create_local_df

# Restored files are split into parts of about this many lines, so no task writes a whole file.
# Smaller inputs use smaller parts, several per core, down to the minimum part size.
PART_LINES = 1 << 20
MIN_LINES_PER_PART = 1 << 14
PARTS_PER_CORE = 4

# Raise maxFileAge so the file stream does not ignore new files with an old modification time.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 256 * 1024**3

# Line ID column: unique across the folder and monotonically increasing within each file split.
LINE_POSITION = "line_place"

# Spark skips files whose names start with '_' or '.'. Those with these extensions are still data.
_DATA_FILE_EXTENSIONS = (".csv", ".txt")


def _url_decode_expr(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"


# ``parts_of`` is encoded three times: as a file name, as a partition value and in the ``_path`` URI.
_PARTS_OF_VALUE = "substring_index(substring_index(_path, '/parts_of=', -1), '/', 1)"
_FILE_NAME = f"""CASE
    WHEN NOT contains(_path, '/parts_of=') THEN {_url_decode_expr("substring_index(_path, '/', -1)")}
    WHEN {_PARTS_OF_VALUE} = '__HIVE_DEFAULT_PARTITION__' THEN ''
    ELSE url_decode({_url_decode_expr(_url_decode_expr(_PARTS_OF_VALUE))}) END AS file_name"""

_LINE_COLUMNS = (
    "_metadata.file_path AS _path",
    "_metadata.file_block_start AS _split",
    "value AS line_text",
)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line in a folder, with its file path (``_path``) and split offset (``_split``).

    Hidden CSV and text files are read from a copy. Other hidden files are skipped with a warning.
    """
    # Pin the minimum partition count so file splits stay the same across scans as executors join.
    num_cores = spark.sparkContext.defaultParallelism
    set_defaults(spark, {"spark.sql.files.minPartitionNum": str(num_cores)})
    hidden_paths = files.list_hidden_files(spark, folder)
    data_paths = [
        path for path in hidden_paths if path.lower().endswith(_DATA_FILE_EXTENSIONS)
    ]
    _warn_skipped_files([path for path in hidden_paths if path not in data_paths])
    copy_dirs = [new_folder(spark, "unhidden") for _ in data_paths]
    for path, copy_dir in zip(data_paths, copy_dirs):
        encoded_name = quote(quote(posixpath.basename(path)))
        files.copy_file(spark, path, f"{copy_dir}/parts_of={encoded_name}/whole")
    return spark.read.text([folder, *copy_dirs], recursiveFileLookup=True).selectExpr(
        *_LINE_COLUMNS
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of incoming files, with the same columns as ``scan_lines``.

    Hidden files are treated as uploads in progress. They are listed in a warning and read once
    they have been renamed.
    """
    files.ensure_folder(spark, folder)
    _warn_skipped_files(files.list_hidden_files(spark, folder))
    reader = spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES, **STREAM_OPTIONS)
    return reader.text(folder).selectExpr(*_LINE_COLUMNS)


def _warn_skipped_files(paths: Sequence[str]) -> None:
    if paths:
        warnings.warn(f"hidden files are not read: {', '.join(paths)}", stacklevel=3)


def _with_line_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn(LINE_POSITION, monotonically_increasing_id())


def parse_csv_rows(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Parse lines straight from a scan into ``file_name``, ``LINE_POSITION`` and string columns.

    The first line of each file is always treated as its header. Blank lines are skipped. Fields are
    mapped by position: empty or missing fields become null, and extra fields are ignored.
    """
    positioned_df = _with_line_position(lines)
    headers_df = (
        positioned_df.filter("_split = 0")
        .groupBy("_path")
        .agg(F.min(LINE_POSITION).alias(LINE_POSITION))
    )
    # Safe to broadcast: one ID per file is smaller than the file listing already held in memory.
    data_df = positioned_df.join(
        broadcast(headers_df.drop("_path")), LINE_POSITION, "left_anti"
    )
    non_blank_df = data_df.filter(f"NOT {is_blank('line_text')}")
    return non_blank_df.selectExpr(
        _FILE_NAME, LINE_POSITION, split_line("line_text", columns)
    )


def read_csv_files(
    spark: SparkSession, folder: str, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Read a folder with ``parse_csv_rows``, returning ``file_name`` and ``columns`` as strings."""
    return parse_csv_rows(scan_lines(spark, folder), columns).drop(LINE_POSITION)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``line_text``, adding a null line per file so empty files appear."""
    lines = scan_lines(spark, folder)
    paths_df = create_local_df(
        spark, [(path,) for path in lines.inputFiles()], "_path string"
    )
    return lines.unionByName(paths_df, allowMissingColumns=True).selectExpr(
        _FILE_NAME, "line_text"
    )


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for the first line of each file."""
    first_split_df = _with_line_position(scan_lines(spark, folder)).filter("_split = 0")
    per_part_df = first_split_df.groupBy("_path").agg(
        min_by("line_text", LINE_POSITION).alias("line_text")
    )
    return per_part_df.groupBy(expr(_FILE_NAME)).agg(
        min_by("line_text", "_path").alias("line_text")
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of whole files (not parts) as ``file_name``, ``line_no`` and ``line_text``."""
    positioned_df = _with_line_position(scan_lines(spark, folder)).selectExpr(
        "*", _FILE_NAME
    )
    lines, stats = materialize_with_aggregates(positioned_df, {"n": "count(*)"})
    order_by = ["_path", "_split", LINE_POSITION]
    numbered_df = rank_rows(lines, order_by, "line_no", ["file_name"], stats["n"])
    return numbered_df.select("file_name", "line_no", "line_text")


def restore_text_files(lines: DataFrame, folder: str) -> str:
    """Write numbered lines back to files in a new folder, and return that folder."""
    return _write_parts(
        _assign_parts(lines, _plan_file_parts(lines)), folder, ["parts_of"]
    )


def restore_csv_files(lines: DataFrame, folder: str) -> str:
    """Restore files like ``restore_text_files``, repeating each file's header in all its parts."""
    plans = _plan_file_parts(lines)
    headers_df = plans.table.selectExpr(
        "file_name",
        "bigint(NULL) AS line_no",
        "header AS line_text",
        "explode(sequence(0L, parts - 1)) AS part",
    )
    with_headers_df = headers_df.unionByName(
        _assign_parts(lines.filter("line_no != 1"), plans)
    )
    # Also partition by part, or a task could concatenate two parts and turn a header into a row.
    return _write_parts(with_headers_df, folder, ["parts_of", "part"])


def _plan_file_parts(lines: DataFrame) -> Lookup:
    """Build a lookup of each file's first line (``header``) and output part count (``parts``)."""
    # Pre-aggregate by key, since max() on a string column would sort all the lines.
    counts_df = lines.groupBy(
        "file_name", expr("IF(line_no = 1, line_text, '') AS header")
    ).count()
    per_file_df = counts_df.groupBy("file_name").agg(
        F.max("header").alias("header"), F.sum("count").alias("n")
    )
    materialized_df, totals = materialize_with_aggregates(
        per_file_df, {"lines": "sum(n)", "bytes": f"sum({row_bytes_expr(per_file_df)})"}
    )
    target_parts = PARTS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    lines_per_part = min(
        max((totals["lines"] or 0) // target_parts, MIN_LINES_PER_PART), PART_LINES
    )
    plans_df = materialized_df.withColumn("parts", ceil(col("n") / lines_per_part))
    return Lookup(plans_df, ("file_name",), totals["bytes"] or 0)


def _assign_parts(lines: DataFrame, plans: Lookup) -> DataFrame:
    # Hash partitioning keeps the parts balanced regardless of gaps in the line numbers.
    part_expr = "pmod(xxhash64(line_no), parts) AS part"
    return plans.attach(lines).selectExpr(
        "file_name", "line_no", "line_text", part_expr
    )


def _write_parts(parts_df: DataFrame, folder: str, levels: Sequence[str]) -> str:
    partition_keys = ["parts_of", "part"]
    sorted_df = (
        parts_df.withColumn("parts_of", url_encode("file_name"))
        .repartition(get_shuffle_partitions(parts_df.sparkSession), *partition_keys)
        .sortWithinPartitions(*partition_keys, asc_nulls_first("line_no"))
    )

    def write(staging_path: str) -> bool:
        writer = sorted_df.select(*levels, "line_text").write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy(*levels).text(staging_path)
        return True

    files.create_if_absent(parts_df.sparkSession, folder, write)
    return folder
