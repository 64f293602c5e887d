"""Five-stage pipeline that turns raw documents into a sharded training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

The input directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
consumes the full output of the previous stage, passes extra columns through unchanged, and returns
an empty result for empty input. Null text is treated as an empty string, and nulls in columns other
than ``doc_id`` are treated as ordinary values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from fareline.llm.corpus import read_corpus_table, read_documents
from fareline.llm.decontamination import drop_contaminated
from fareline.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    symbol_quality_weight,
)
from fareline.llm.near_duplicates import drop_near_duplicates
from fareline.llm.queries import (
    MIN_QUALITY,
    SHARDS,
    SOURCE_WEIGHTS,
    train_quality_model,
)
from fareline.llm.sharding import assign_shards, build_uniform_layout, write_shards
from fareline.llm.staging import scratch, stage
from fareline.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a line-level quality model trained on the labels in ``sf_dir``.

    Each row is scored on its text only, regardless of its ID or whether it is a duplicate.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Documents with no words are never clustered. Rows with a null ID are dropped, and only one row
    is kept per ID.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table.

    Documents with no words never match. Rows with a null ID are dropped, and only one row is kept
    per ID.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; each document is dropped or emitted once per epoch.

    A null source is ordered last. Rows with a null ID are dropped, and rows that share an ID count
    as one document.
    """
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), symbol_quality_weight()
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, keeping all rows, even with duplicate or null IDs."""
    return assign_shards(docs, build_uniform_layout(SHARDS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    with scratch(spark) as materialize:
        for _, transform in STAGES[:-1]:
            docs = materialize(transform(spark, docs, sf_dir)).rows
        return stage(STAGES[-1][1](spark, docs, sf_dir)).rows


def main() -> None:
    """Run the pipeline and write the output shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
