"""Run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fareline.llm.corpus import (
    assign_fold,
    select_id_and_text,
    read_corpus_table,
    read_documents,
)
from fareline.llm.decontamination import build_contamination_report
from fareline.llm.host_rules import apply_host_rules
from fareline.llm.language_model import ClassBigramModel
from fareline.llm.licence_catalogue import load_standard_licences
from fareline.llm.licences import scan_licences
from fareline.llm.line_index import drop_common_lines
from fareline.llm.mixing import (
    assign_round_robin_weights,
    plan_mix,
    symbol_quality_weight,
)
from fareline.llm.near_duplicates import cluster_near_duplicates
from fareline.llm.passages import remove_duplicate_passages
from fareline.llm.quality_classifier import QualityModel
from fareline.llm.sharding import assign_shards, build_uniform_layout, shard_for_key

SHARDS = 16
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)

# Folds held out from training so that the two models can be evaluated on them.
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of text in an earlier document."""
    return remove_duplicate_passages(read_documents(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts in each document."""
    return scan_licences(read_documents(spark, data_dir), load_standard_licences(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for word substitutions."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return build_contamination_report(read_documents(spark, data_dir), benchmark)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules per document and then per host, using ``source`` as the host."""
    return apply_host_rules(read_documents(spark, data_dir), col("source"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added."""
    digests = select_id_and_text(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "crc32(binary(text)) AS text_crc32"
    )
    sharded_df = assign_shards(
        digests.withColumn("law", lit("key")), build_uniform_layout(SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_layout(SHARDS + 1))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by at least ten documents and return a digest of the remaining text."""
    cleaned_df = drop_common_lines(read_documents(spark, data_dir))
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the line quality model on the labelled documents outside the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        assign_fold() != QUALITY_TEST_FOLD
    )
    return QualityModel.fit(read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the expected fraction of its text in good lines."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    held_out = (assign_fold() == QUALITY_TEST_FOLD).alias("held_out")
    scored_df = read_documents(spark, data_dir).select("doc_id", held_out, score)
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and mark the first in each cluster as kept."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on all but the test fold."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold() == LANGUAGE_TEST_FOLD
    scored_df = ClassBigramModel.fit(docs.filter(~held_out)).score(docs)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), symbol_quality_weight()
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )
