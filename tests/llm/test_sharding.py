"""Tests for hierarchical hash sharding: row distribution and rebalancing after layout changes."""

import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fareline.llm import queries
from fareline.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpora import index_by_doc_id, make_documents_df
from tests.support import collect_records

NUM_KEYS = 60_000


def count_shard_moves(spark, old_layout, new_layout):
    """Return the number of keys for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key("id", old_layout), shard_for_key("id", new_layout))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def test_shards_receive_keys_in_proportion_to_their_weights(spark):
    layout = [
        Shard(7, "east", "a", 1),
        Shard(3, "west", "a", 4),
        Shard(9, "east", "b", 2.5),
        Shard(4, "east", "a", 0.5),
        Shard(5, "north", "a", 0),
    ]
    counts = count_shard_moves(spark, layout, layout[::-1])
    assert all(old == new for old, new in counts)
    for shard in layout:
        key_count = counts.get((shard.number, shard.number), 0)
        assert key_count == pytest.approx(NUM_KEYS * shard.weight / 8, rel=0.05)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    counts = count_shard_moves(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    moves = {pair: count for pair, count in counts.items() if pair[0] != pair[1]}
    assert set(moves) == {(old, 16) for old in range(16)}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / 17, rel=0.05)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    old_layout = build_uniform_layout(24)
    new_layout = [
        replace(shard, weight=3) if shard.number == 13 else shard
        for shard in old_layout
    ]
    moves = [
        (old_layout[a].path, old_layout[b].path)
        for a, b in count_shard_moves(spark, old_layout, new_layout)
        if a != b
    ]
    assert moves
    for old_path, new_path in moves:
        depth = next(
            depth for depth in (1, 2, 3) if old_path[:depth] != new_path[:depth]
        )
        assert new_path[:depth] == old_layout[13].path[:depth]


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_layout_with_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(
            "id", [Shard(n, "r", "a", weight) for n, weight in enumerate(weights)]
        )


def test_duplicate_keys_are_colocated_and_written_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark, ["hot" if n % 3 == 0 else f"text {n % 40}" for n in range(600)]
    )
    sharded_df = assign_shards(docs_df, build_uniform_layout(3), key="text")
    assert sharded_df.select("text", "shard").distinct().count() == 41
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    slots_per_shard = [
        [
            slot
            for path in sorted(shard_dir.glob("*/*.parquet"))
            for slot in pq.read_table(path)["slot"]
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, slots_per_shard)) == 600
    assert all(
        [slot.as_py() for slot in slots] == list(range(len(slots)))
        for slots in slots_per_shard
    )


@pytest.mark.parametrize("epochs", [2, 5])
def test_document_repeats_are_spaced_apart_within_shard(spark, epochs):
    docs_df = spark.range(700 * epochs).selectExpr("id % 700 AS doc_id")
    rows = collect_records(
        assign_shards(docs_df, build_uniform_layout(2)).orderBy("doc_id", "slot")
    )
    shard_sizes = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in (0, 1) for slot in range(shard_sizes[shard])
    ]
    for prev, curr in pairwise(rows):
        if prev["doc_id"] == curr["doc_id"]:
            assert curr["slot"] - prev["slot"] > shard_sizes[prev["shard"]] / (
                2 * epochs
            )


def test_null_id_rows_are_shuffled_deterministically_by_content_and_seed(spark):
    def get_shuffled_texts(docs_df, seed):
        rows = collect_records(
            assign_shards(docs_df, build_uniform_layout(2), seed=seed).orderBy("slot")
        )
        assert [row["slot"] for row in rows] == list(range(300))
        return [row["text"] for row in rows]

    docs_df = spark.range(300).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text"
    )
    assert (
        get_shuffled_texts(docs_df, 0)
        == get_shuffled_texts(docs_df.repartition(7), 0)
        != get_shuffled_texts(docs_df, 1)
    )


def test_shard_placement_assigns_each_document_once_with_contiguous_slots(
    spark, corpus
):
    placements = index_by_doc_id(queries.shard_placement(spark, corpus.folder))
    shard_sizes = Counter(row["shard"] for row in placements.values())
    assert set(shard_sizes) <= set(range(16))
    slots = sorted((row["shard"], row["slot"]) for row in placements.values())
    assert slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    for doc_id, text in corpus.texts.items():
        row, encoded = placements[doc_id], (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 1,
            zlib.crc32(encoded),
        )
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], 16)
    updated_df = make_documents_df(
        spark, dict.fromkeys(list(placements)[::3], "another text")
    )
    for row in collect_records(assign_shards(updated_df, build_uniform_layout(16))):
        assert row["shard"] == placements[row["doc_id"]]["shard"]
