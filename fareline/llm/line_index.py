"""Remove lines shared by many documents, using an incrementally built index.

The index is a folder of runs: Parquet tables of line hashes and their document counts, sorted by
hash. Each batch uses a sort-merge anti join against the runs to exclude lines already known to be
common, and writes the rest as a level-0 run. When a level is full, its runs are compacted into one
run at the next level, so a hash is rewritten once per level and the number of runs grows
logarithmically with the number of batches.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.staging import scratch, coalesce_to_source, stage
from fareline.sources import files
from fareline.sources.tables import write_if_absent
from fareline.workspace import new_folder, create_local_df

# Lines are identified by a 128-bit hash, so collisions are negligible even at a trillion lines.
_RUN_SCHEMA = "hash binary, n_documents bigint"


class Run(NamedTuple):
    """A sorted run holding the counts for batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    level: int

    @property
    def name(self) -> str:
        """The run's folder name."""
        return f"run-{self.first:09d}-{self.last:09d}-{self.level}"


def hash_lines(texts: DataFrame) -> DataFrame:
    """Return doc_id and ``hashes``: the MD5 of each normalized line, or null for a blank line.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters.
    """

    def hash_line(line: Column) -> Column:
        # lower() is equivalent to translate() on ASCII text, and many times faster.
        is_ascii = octet_length(line) == length(line)
        translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
        return when(line != "", md5(when(is_ascii, lower(line)).otherwise(translated)))

    whitespace = lit(string.whitespace)
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, whitespace))
    return texts.select("doc_id", transform(trimmed, hash_line).alias("hashes"))


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    doc_hashes = lines.select(
        explode(array_compact(array_distinct("hashes"))).alias("hex")
    )
    return doc_hashes.groupBy(unhex("hex")).count().toDF("hash", "n_documents")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hash").agg(F.sum("n_documents").alias("n_documents"))


class LineIndex:
    """An index of each line's document frequency, exact up to ``min_documents``.

    A document must belong to only one batch. Runs are written atomically, and a compacted run
    supersedes its inputs, so an interrupted step is safe to retry. Always open a folder with the
    same ``min_documents``, and from one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 3,
    ) -> None:
        if min_documents < 1 or runs_per_level < 2:
            raise ValueError(
                "min_documents must be at least 1, and runs_per_level at least 2"
            )
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._is_common = col("n_documents") >= min_documents
        self._runs_per_level = runs_per_level
        self._written: dict[Run, files.CreatedPath | None] = {}

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        names = files.list_visible_children(self._spark, self._folder)
        stored_runs = [Run(*map(int, name.split("-")[1:])) for name in names]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, docs: DataFrame, batch: int) -> None:
        """Index a batch of documents. A batch number at or below the last one adds nothing."""
        self.add_lines(
            hash_lines(deduplicate_by_doc_id(select_id_and_text(docs))), batch
        )

    def add_lines(self, lines: DataFrame, batch: int) -> None:
        """Index a batch like ``add``, given the output of ``hash_lines``."""
        runs = self.runs()
        if batch > (runs[-1].last if runs else -1):
            known_common = self._read(runs).filter(self._is_common).hint("merge")
            new_counts = _count_documents_per_line(lines).join(
                known_common, "hash", "left_anti"
            )
            self._write(coalesce_to_source(new_counts, lines), Run(batch, batch, 0))
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines in at least ``min_documents`` documents across all batches."""
        return self._merged(self.runs()).filter(self._is_common).select("hash")

    def strip(self, docs: DataFrame) -> DataFrame:
        """Remove the currently common lines, returning the same columns as ``drop_common_lines``.

        The runs are filtered to the lines in these documents before their counts are summed. If the
        batch's hashes can be broadcast, the rest of the index is not shuffled.
        """
        texts = deduplicate_by_doc_id(select_id_and_text(docs))
        with scratch(self._spark) as stage_temp:
            lines = stage_temp(hash_lines(texts)).rows
            batch_hashes = stage_temp(_count_documents_per_line(lines).select("hash"))
            counts = _summed(
                self._read(self.runs()).join(batch_hashes.lookup, "hash", "left_semi")
            )
            return _remove_lines(
                texts, lines, counts.filter(self._is_common).select("hash")
            )

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self._runs_per_level :]
            if (
                len(latest_runs) < self._runs_per_level
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged_run = Run(
                latest_runs[0].first, latest_runs[-1].last, latest_runs[0].level + 1
            )
            self._write(self._merged(latest_runs), merged_run)
            for created_path in filter(
                None, (self._written.pop(run, None) for run in latest_runs)
            ):
                created_path.remove()

    def _merged(self, runs: list[Run]) -> DataFrame:
        counts = self._read(runs)
        return coalesce_to_source(_summed(counts), counts)

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_local_df(self._spark, [], _RUN_SCHEMA)
        folders = (f"{self._folder}/{run.name}" for run in runs)
        return self._spark.read.schema(_RUN_SCHEMA).parquet(*folders)

    def _write(self, counts: DataFrame, run: Run) -> None:
        ordered = counts.sortWithinPartitions("hash")
        self._written[run] = write_if_absent(
            ordered, f"{self._folder}/{run.name}", keep_empty=True
        )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, n_batches: int = 4
) -> DataFrame:
    """Remove lines whose normalized form appears in at least ``min_documents`` documents.

    Documents are added to a temporary index in ``n_batches`` batches; the batch count does not
    affect the result. Returns doc_id, n_lines (before removal), n_dropped and the remaining text.
    Null or empty text counts as one empty line. Blank lines are always kept, and a line counts at
    most once per document. Null or duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    folder = new_folder(spark, "line-index")
    index = LineIndex(spark, folder, min_documents)
    try:
        with scratch(spark) as stage_temp:
            lines = stage_temp(hash_lines(texts)).rows
            for batch in range(n_batches):
                index.add_lines(
                    lines.filter(f"pmod(xxhash64(doc_id), {n_batches}) = {batch}"),
                    batch,
                )
            return _remove_lines(texts, lines, index.common_lines())
    finally:
        files.CreatedPath(spark, folder).remove()


def _remove_lines(
    texts: DataFrame, lines: DataFrame, common_hashes: DataFrame
) -> DataFrame:
    """Remove common lines, joining back only their line numbers to avoid shuffling line text."""
    exploded = lines.select("doc_id", posexplode("hashes").alias("line_no", "hex"))
    with scratch(texts.sparkSession) as stage_temp:
        matched = exploded.join(
            stage_temp(common_hashes).lookup, unhex("hex") == col("hash"), "left_semi"
        )
        line_numbers = matched.groupBy("doc_id").agg(
            collect_list("line_no").alias("dropped")
        )
        dropped = stage(coalesce_to_source(line_numbers, lines))
    remaining_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    return (
        texts.join(dropped.lookup, "doc_id", "left")
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
            coalesce(array_join(expr(remaining_expr), "\n"), "text").alias("text"),
        )
    )
