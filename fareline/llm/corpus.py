"""Corpus table readers and column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    ln,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from fareline.llm.staging import BATCH_SETTINGS, stage
from fareline.session import SCAN_SETTINGS, set_defaults
from fareline.sources.catalog import table_path
from fareline.sources.files import size_in_bytes
from fareline.workspace import ROW_GROUP_BYTES

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    set_defaults(spark, SCAN_SETTINGS | BATCH_SETTINGS)
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to use every core."""
    documents = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        size_in_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * ROW_GROUP_BYTES
    )
    return documents.repartition(parallelism, "doc_id") if is_small else documents


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by it.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, with
    the other columns breaking ties. Only rows with duplicate ids are shuffled.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = stage(
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.n_rows:
        return docs_with_id
    sort_key = struct("row.text", to_json("row"))
    deduplicated = (
        docs_with_id.join(duplicate_ids.lookup, "doc_id", "left_semi")
        .select("doc_id", struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return docs_with_id.join(duplicate_ids.lookup, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` with nulls as empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_cols)


def assign_fold(id_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Assign a held-out evaluation fold: the CRC-32 of the id as a string, modulo ``n_folds``."""
    return crc32(col(id_col).cast("string").cast("binary")) % n_folds


def exponential_draw(*keys: Column | str) -> Column:
    """Return a strictly positive standard exponential variate, deterministic in the keys."""
    return -ln((shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52))
