"""Test the pipeline on documents with synthetic defects, and each stage on edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from fareline.llm.corpus import read_documents
from fareline.llm.staging import stage
from tests.llm.corpora import CLASHING_NAMES, TextGenerator, make_documents_df
from tests.support import collect_records

STAGES = dict(corpus_pipeline.STAGES)


def test_each_filter_drops_exactly_its_injected_bad_documents(spark, sample):
    generator = TextGenerator(15)
    clean_texts = [generator.prose(9) for _ in range(20)]
    benchmark_text = sample.rows("benchmark")[0]["text"]
    bad_texts_by_stage = {
        "quality_classifier": [generator.prose(5).replace(" ", "### "), "Buy " * 300],
        "near_dedup": [
            clean_texts[0],
            f"{clean_texts[1]} Two more.",
            clean_texts[2].replace("\n", " "),
        ],
        "decontamination": [
            f"{generator.prose(4)} {benchmark_text} {generator.prose(4)}"
        ],
    }
    texts = clean_texts + [
        text for bad_texts in bad_texts_by_stage.values() for text in bad_texts
    ]
    docs_df = make_documents_df(spark, texts)
    for name, bad_texts in bad_texts_by_stage.items():
        docs_df = stage(STAGES[name](spark, docs_df, sample.folder)).rows
        texts = texts[:20] + texts[20 + len(bad_texts) :]
        assert [
            row["text"] for row in collect_records(docs_df.orderBy("doc_id"))
        ] == texts


def test_end_to_end_run_produces_clean_deduplicated_shards(spark, sample):
    rows = collect_records(corpus_pipeline.run(spark, sample.folder))
    assert list(rows[0]) == [*sample.documents[0], "shard", "slot"]
    repeats = Counter(row["doc_id"] for row in rows)
    assert set(repeats.values()) == {1, 2} and len(repeats) > len(sample.texts) / 2
    assert len({row["text"] for row in rows}) == len(repeats)
    assert all(row["text"] == sample.texts[row["doc_id"]] for row in rows)
    benchmark_texts = [item["text"] for item in sample.rows("benchmark")]
    assert not any(text in row["text"] for text in benchmark_texts for row in rows)
    low_quality_ids = {
        label["doc_id"] for label in sample.rows("labels") if not label["quality"]
    }
    assert len(low_quality_ids & repeats.keys()) <= len(low_quality_ids) / 10
    shard_sizes = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_passes_through_edge_case_rows_and_extra_columns(spark, odd, name):
    base_df = read_documents(spark, odd.folder)
    extra_cols = dict.fromkeys([*CLASHING_NAMES, "a.b c"], lit("x")) | {
        "tags": expr("map(1, 2)")
    }
    docs_df = (
        base_df.union(base_df)
        .union(base_df.withColumn("doc_id", lit(None)))
        .withColumns(extra_cols)
    )
    generated_cols = ("shard", "slot") if name == "sharding" else ()
    result_df = STAGES[name](spark, docs_df, odd.folder).drop(*generated_cols)
    input_rows = collect_records(docs_df.drop(*generated_cols))
    output_rows = collect_records(result_df)
    assert result_df.dtypes == docs_df.drop(*generated_cols).dtypes
    assert output_rows and all(row in input_rows for row in output_rows)
    is_row_wise = name in ("quality_classifier", "sharding")
    assert any(row["doc_id"] is None for row in output_rows) == is_row_wise


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, odd, name):
    docs_df = make_documents_df(spark, [])
    result_df = STAGES[name](spark, docs_df, odd.folder)
    assert (
        result_df.isEmpty()
        and result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    )
