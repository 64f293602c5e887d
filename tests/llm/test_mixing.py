"""Test source mixing against iterative redistribution and weighted sampling probabilities."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from fareline.llm import queries
from fareline.llm.mixing import (
    MixSettings,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from fareline.workspace import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
    split_words,
)
from tests.support import collect_records


def compute_redistributed_targets(sizes, weights, share=1.5, epochs=2):
    targets, budget = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while weights:
        scale = budget / sum(weights.values())
        targets |= {
            name: min(scale * w, epochs * sizes[name]) for name, w in weights.items()
        }
        capped = [
            name for name, weight in weights.items() if scale * weight > targets[name]
        ]
        budget -= sum(targets[name] for name in capped)
        weights = {
            name: weight
            for name, weight in weights.items()
            if capped and name not in capped
        }
    return targets


def assert_targets_are_met(plan, weights, **settings):
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in compute_redistributed_targets(
        sizes, weights, **settings
    ).items():
        rows, epochs = rows_by_source[name], target / max(sizes[name], 1)
        max_doc_size = max(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target) <= max_doc_size / 2 + 1e-6
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                sizes[name],
                pytest.approx(target),
            )
            assert (
                row["taken"] == row["size"] * row["repeats"]
                and abs(row["repeats"] - epochs) < 1
            )


def test_source_mix_meets_targets_within_tolerance(spark, corpus):
    plan = index_by_doc_id(queries.source_mix(spark, corpus.folder))
    assert {doc_id: row["size"] for doc_id, row in plan.items()} == {
        doc_id: len(split_words(text)) for doc_id, text in corpus.texts.items()
    }
    sources = sorted(
        {row["source"] for row in corpus.documents}, key=lambda s: (s is None, s)
    )
    assert_targets_are_met(plan, dict(zip(sources, cycle((3, 1, 2)))))


@pytest.mark.parametrize("share", [0.3, 2.2, 9.0])
def test_redistributes_shortfall_from_small_sources(spark, share):
    generator = TextGenerator(14)
    doc_counts = {
        "hot": 400,
        "mid": 120,
        "small": 30,
        "tiny": 2,
        "unlisted": 9,
        "unwanted": 9,
    }
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    texts = [generator.text(generator.randint(1, 30)) for _ in sources]
    docs_df = make_documents_df(spark, [*texts, ""], [*sources, None])
    weights = {"hot": 1.0, "mid": 0.5, "small": 2.0, "tiny": 9.0, None: 4.0}
    weights_df = create_local_df(
        spark, [*weights.items(), ("unwanted", 0)], "source string, weight double"
    )
    plan = index_by_doc_id(
        plan_mix(docs_df, weights_df, settings=MixSettings(share, max_epochs=3))
    )
    assert_targets_are_met(plan, weights, share=share, epochs=3)


def test_first_draw_per_source_is_proportional_to_quality_weight(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'w' AS text", "id div 4 AS source"
    )
    quality = expr("array(1, 2, 5, NULL)[int(doc_id % 4)]")
    plan_df = plan_mix(
        docs_df,
        assign_round_robin_weights(docs_df, [1]),
        quality,
        MixSettings(total_share=0.25),
    )
    draw_counts = Counter(
        row["doc_id"] % 4 for row in collect_records(plan_df.filter("repeats = 1"))
    )
    frequencies = [draw_counts[i] / 3000 for i in range(4)]
    assert frequencies == pytest.approx([1 / 8, 2 / 8, 5 / 8, 0], abs=0.03)


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [TextGenerator(n).text(5 + n % 7) for n in range(200)], list("abcd") * 50
    )
    weights_df = assign_round_robin_weights(docs_df, [3, 1, 2])
    planned_repeats = Counter(
        {
            doc_id: row["repeats"]
            for doc_id, row in index_by_doc_id(plan_mix(docs_df, weights_df)).items()
        }
    )
    mixed_df = mix_sources(docs_df.repartition(7), weights_df)
    assert (
        set(planned_repeats.values()) == {0, 1, 2} and mixed_df.dtypes == docs_df.dtypes
    )
    assert (
        Counter(row["doc_id"] for row in collect_records(mixed_df)) == planned_repeats
    )
