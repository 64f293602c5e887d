"""Test near-duplicate clustering and its underlying algorithms against all-pairs comparison."""

import random

import numpy as np
import pytest

from fareline.llm import components, near_duplicates, sketches
from fareline.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, mix64
from fareline.llm.near_duplicates import cluster_near_duplicates
from fareline.llm.staging import stage
from fareline.workspace import create_local_df
from tests.llm.corpora import (
    TextGenerator,
    index_by_doc_id,
    make_documents_df,
    near_duplicate_roots,
    connected_components,
)


def flatten_with_bounds(sets):
    return np.concatenate(sets), lengths_to_bounds(
        np.array([len(elements) for elements in sets])
    )


def get_component_ids(spark, texts):
    clustered = index_by_doc_id(
        cluster_near_duplicates(make_documents_df(spark, texts))
    )
    return {doc_id: row["component_id"] for doc_id, row in clustered.items()}


def test_early_stopping_matches_sketch_from_all_rounds():
    rng, num_bins = np.random.default_rng(3), 24
    sets = [rng.integers(0, 2**64, count, np.uint64) for count in (1, 0, 2, 30, 900)]
    for elements, sketch in zip(
        sets, sketches.similarity_sketches(*flatten_with_bounds(sets), num_bins)
    ):
        bins = [2**64 - 1] * num_bins
        for round_idx in range(2 * num_bins):
            for value in mix64(
                elements + np.uint64((round_idx + 1) * int(GOLDEN_RATIO_64) % 2**64)
            ).tolist():
                bin_idx = (
                    (value % 2**24) * num_bins // 2**24
                    if round_idx < num_bins
                    else round_idx - num_bins
                )
                bins[bin_idx] = min(bins[bin_idx], round_idx * 2**58 + value // 2**6)
        assert sketch.tolist() == bins and (max(bins) < 2**64 - 1) == bool(
            len(elements)
        )


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketches_estimate_similarity_at_least_as_well_as_independent_hashes(union):
    elements = np.random.default_rng(union).integers(0, 2**64, (500, union), np.uint64)
    full_sketches, subset_sketches = (
        sketches.similarity_sketches(*flatten_with_bounds(list(sets)), 240)
        for sets in (elements, elements[:, union // 4 :])
    )
    estimates = (full_sketches == subset_sketches).mean(1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() <= 1.15 * 0.75 * 0.25 / 240
    assert (
        (
            sketches.band_keys(full_sketches, 48)
            == sketches.band_keys(subset_sketches, 48)
        )
        .any(1)
        .all()
    )


def test_intersections_are_exact_for_rare_and_common_elements(monkeypatch):
    monkeypatch.setattr(sketches, "_MATRIX_CELLS", 1000)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.zipf(1.3, rng.integers(1, 60))) for _ in range(150)]
    expected = [[len(np.intersect1d(left, right)) for right in sets] for left in sets]
    assert np.array_equal(
        sketches.intersection_sizes(*flatten_with_bounds(sets)), np.triu(expected, 1)
    )


def test_contraction_finds_components_of_path_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "FINAL_LINK_LIMIT", 40)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(-50, 250)] + [
        (1500, n) for n in range(1000, 1400)
    ]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    staged = stage(create_local_df(spark, edges, "left bigint, right bigint"))
    actual = components.connected_components(staged, stage).rows.collect()
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    generator = TextGenerator(11)
    at_threshold = generator.words(104)
    below_threshold = generator.words(105)
    chain_words = generator.words(200)
    word_lists = [
        at_threshold,
        at_threshold[:79],
        below_threshold,
        below_threshold[:79],
    ]
    word_lists += [chain_words[start : start + 104] for start in (30, 0, 20, 10)]
    component_ids = get_component_ids(spark, [" ".join(words) for words in word_lists])
    assert component_ids == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 4}


def test_splitting_large_buckets_into_blocks_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    generator = TextGenerator(12)
    base = generator.words(120)
    template = generator.words(70)
    variants = [generator.edited(base, generator.randint(1, 9)) for _ in range(90)]
    word_lists = [
        *variants,
        *(generator.edited(words, 2) for words in variants[::2]),
        *[variants[7]] * 50,
    ]
    word_lists += [
        template + generator.words(generator.randint(5, 30)) for _ in range(60)
    ]
    generator.shuffle(word_lists)
    texts = dict(enumerate(" ".join(words) for words in word_lists))
    expected = near_duplicate_roots(texts)
    assert 30 < len(set(expected.values())) < 150
    assert get_component_ids(spark, texts) == expected


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of sets sent to tiles per verification pass, using 20-document blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 20)
    original_links = near_duplicates._links
    row_counts = []

    def spy_on_links(tiles, *args):
        row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    return row_counts


def test_verification_scales_linearly_for_large_groups_of_similar_documents(
    spark, shipped
):
    generator = TextGenerator(13)
    base = generator.text(150)
    template = generator.text(100)
    texts = [f"{base} {n}" for n in range(1500)]
    texts += [f"{template} {generator.text(25)}" for _ in range(1500)]
    assert get_component_ids(spark, texts) == {
        n: 0 if n < 1500 else n for n in range(3000)
    }
    assert sum(shipped) < 4 * 1500


def test_skips_comparisons_between_clusters_just_below_threshold(spark, shipped):
    generator = TextGenerator(14)
    prefix = generator.text(130)
    suffixes = [generator.text(25), generator.text(25)]
    texts = [f"{prefix} {suffixes[n % 2]} {n}" for n in range(2000)]
    assert get_component_ids(spark, texts) == {n: n % 2 for n in range(2000)}
    assert sum(shipped) < 4 * 2000


def test_clusters_pages_via_template_document_without_all_pairs_comparison(
    spark, shipped
):
    generator = TextGenerator(15)
    template = generator.text(100)
    texts = [*(f"{template} {generator.text(25)}" for _ in range(2000)), template]
    assert set(get_component_ids(spark, texts).values()) == {0}
    assert sum(shipped) < 15 * 2000
