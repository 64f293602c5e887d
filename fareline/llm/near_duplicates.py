"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sketches that match in a band share a bucket. A member is pruned from a bucket if it has too many
   unique shingles to reach the threshold with any other member. This empties buckets of pages that
   only share a template.
3. Buckets with the same smallest id form a cell, which is verified against the full shingle sets in
   blocks of bounded size. Each block emits a spanning forest instead of all matching pairs.
4. If a cell spans several blocks and still contains several clusters, the remaining pairs are also
   verified block by block, so bucket size is never capped. Only unnecessary comparisons are
   skipped: within the largest cluster, or between members sharing too little with other clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    zeroifnull,
)

from fareline.llm.arrays import (
    lengths_to_bounds,
    mix64,
    local_connected_components,
    sums,
    to_list_array,
)
from fareline.llm.components import connected_components
from fareline.llm.corpus import deduplicate_by_doc_id, select_id_and_text
from fareline.llm.sketches import (
    band_keys,
    intersection_sizes,
    shingle_sets,
    similarity_sketches,
)
from fareline.llm.staging import Stage, Staged, scratch, stage
from fareline.llm.text_blocks import iter_text_blocks

# Approximate limits on the number of documents and shingles in each block of a cell.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

_FINGERPRINT_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.

    Banding misses a pair with similarity ``s`` with probability ``(1 - s ** band_size) ** bands``:
    by default 2 in a million at the threshold, and 5 in a billion at 80%.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and kept.
    Words are compared with ASCII letters lowercased. A text without words has no shingles and
    matches nothing, not even its exact duplicates. The similarity threshold is inclusive. Null or
    duplicate ids are handled as in ``deduplicate_by_doc_id``.
    """
    return _compute_clusters(deduplicate_by_doc_id(select_id_and_text(docs)), config)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``cluster_near_duplicates``."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = stage(
        _compute_clusters(select_id_and_text(docs), config)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        duplicates.lookup, docs["doc_id"] == duplicates.rows["doc_id"], "left_anti"
    )


def _compute_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    with scratch(texts.sparkSession) as stage_temp:
        sketches = stage_temp(_compute_sketches(texts, config)).rows
        duplicate_sets = stage_temp(
            _find_shared_keys(sketches.filter("n_shingles > 0"), _FINGERPRINT_COLUMNS)
        )
        doc_nodes = sketches.join(duplicate_sets.lookup, _FINGERPRINT_COLUMNS, "left")
        doc_nodes = doc_nodes.withColumn("node", coalesce("first", "doc_id"))
        representatives = doc_nodes.filter("node = doc_id AND n_shingles > 0")
        bucketed = representatives.select(
            "doc_id", "n_shingles", explode("bands").alias("bucket")
        )
        members = stage_temp(
            bucketed.join(
                stage_temp(_find_shared_keys(bucketed, ["bucket"])).rows, "bucket"
            ).drop("bucket")
        )

        candidates = stage_temp(members.rows.select("doc_id").distinct())
        doc_shingles = stage_temp(
            _compute_shingle_sets(texts.join(candidates.lookup, "doc_id"), config)
        ).rows
        cells = stage_temp(_prune_candidates(members.rows, doc_shingles, config)).rows
        components = _compute_verified_components(
            cells, doc_shingles, config, stage_temp
        )

        clustered = doc_nodes.join(components.lookup, "node", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )
        return stage(clustered.withColumn("kept", expr("doc_id = component_id"))).rows


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set fingerprint and band keys."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches, lower=True):
            shingles, bounds = shingle_sets(block, config.shingle_words)
            sketch_size = config.bands * config.band_size
            keys = band_keys(
                similarity_sketches(shingles, bounds, sketch_size), config.bands
            ).ravel()
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": np.diff(bounds),
                    "high": sums(shingles, bounds).view(np.int64),
                    "low": sums(mix64(shingles), bounds).view(np.int64),
                    "bands": to_list_array(keys, np.arange(len(bounds)) * config.bands),
                }
            )

    schema = (
        "doc_id bigint, n_shingles bigint, high bigint, low bigint, bands array<bigint>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_text_blocks(batches, lower=True):
            shingles, bounds = shingle_sets(block, config.shingle_words)
            shingle_lists = to_list_array(shingles.view(np.int64), bounds)
            yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": shingle_lists})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _find_shared_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return keys shared by multiple documents, with the minimum id and shingle count for each."""
    aggs = F.min("doc_id").alias("first"), F.min("n_shingles").alias("smallest")
    return (
        rows.groupBy(*keys).agg(*aggs, count("*").alias("n")).filter("n > 1").drop("n")
    )


def _prune_candidates(
    members: DataFrame, doc_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return cell, doc_id and n_shingles, excluding members that cannot match within their bucket.

    A set's overlap with another is at most the number of its shingles found in any other candidate.
    A similarity of ``p`` percent requires an overlap of ``p / (100 + p)`` of their summed sizes.
    """
    by_shingle = doc_shingles.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter("n = 1")
    percent = config.min_percent
    max_overlap = col("n_shingles") - zeroifnull("count")
    return (
        members.join(unique_shingles.groupBy("doc_id").count(), "doc_id", "left")
        .filter(100 * max_overlap >= percent * col("n_shingles"))
        .filter(
            (100 + percent) * max_overlap
            >= percent * (col("n_shingles") + col("smallest"))
        )
        .selectExpr("first AS cell", "doc_id", "n_shingles")
        .distinct()
    )


def _compute_verified_components(
    cells: DataFrame,
    doc_shingles: DataFrame,
    config: SimilarityConfig,
    stage_temp: Stage,
) -> Staged:
    aggs = (
        F.min("doc_id").alias("hub"),
        count("*").alias("n"),
        _block_count("true").alias("blocks"),
    )
    cell_stats = stage_temp(cells.groupBy("cell").agg(*aggs).filter("n > 1"))
    members = cells.join(cell_stats.lookup, "cell")

    # Replicate one hub document to every block of its cell to connect large clusters across blocks.
    block_expr = "array(pmod(xxhash64(cell, doc_id), blocks))"
    tile = f"explode(IF(doc_id = hub, sequence(0, blocks - 1), {block_expr})) AS tile"
    edges = stage_temp(
        _links(members.selectExpr("doc_id", "cell", tile), doc_shingles, config)
    )
    components = connected_components(edges, stage_temp)
    if cell_stats.rows.filter("blocks > 1").isEmpty():
        return components

    doc_components = components.lookup.withColumnRenamed("node", "doc_id")
    large_cells = members.filter("blocks > 1").join(doc_components, "doc_id", "left")
    large_cells = large_cells.selectExpr(
        "cell", "doc_id", "n_shingles", "nvl(component, doc_id) AS class"
    )
    large_cells = stage_temp(large_cells).rows
    multi_cluster_cells = stage_temp(_find_multi_cluster_keys(large_cells, "cell"))
    if not multi_cluster_cells.n_rows:
        return components

    unresolved = large_cells.join(multi_cluster_cells.lookup, "cell", "left_semi")
    tiles = _assign_remaining_tiles(
        _flag_distinctive(unresolved, doc_shingles, config, stage_temp), stage_temp
    )
    return connected_components(
        stage_temp(_links(tiles, doc_shingles, config).union(components.rows)),
        stage_temp,
    )


def _find_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that appear in more than one cluster (``class``)."""
    flagged = rows.groupBy(key).agg(expr("min(class) != max(class) AS differ"))
    return flagged.filter("differ").select(key)


def _flag_distinctive(
    members: DataFrame,
    doc_shingles: DataFrame,
    config: SimilarityConfig,
    stage_temp: Stage,
) -> DataFrame:
    """Add ``is_distinctive``, flagging members that can only match smaller sets in other clusters.

    The smaller of two matching sets shares at least ``2p / (100 + p)`` of its shingles. A
    distinctive member shares less than that with other clusters, so two distinctive members never
    need to be compared.
    """
    clusters = stage_temp(members.select("doc_id", "class").distinct())
    shingle = explode("shingles").alias("shingle")
    exploded = doc_shingles.join(clusters.lookup, "doc_id").select(
        "doc_id", "class", shingle
    )
    cross_cluster = stage_temp(_find_multi_cluster_keys(exploded, "shingle"))
    overlaps = (
        exploded.join(cross_cluster.lookup, "shingle", "left_semi")
        .groupBy("doc_id")
        .count()
    )
    percent = config.min_percent
    is_distinctive = (100 + percent) * zeroifnull("count") < 2 * percent * col(
        "n_shingles"
    )
    flagged = members.join(overlaps, "doc_id", "left").withColumn(
        "is_distinctive", is_distinctive
    )
    return stage_temp(flagged.drop("count")).rows


def _block_count(condition: str) -> Column:
    """Return the number of blocks needed for the rows in a group that satisfy a SQL condition."""
    blocks_by_docs = f"count_if({condition}) / {BLOCK_DOCUMENTS}"
    blocks_by_shingles = f"sum(IF({condition}, n_shingles, 0)) / {BLOCK_SHINGLES}"
    return expr(f"ceil(greatest({blocks_by_docs}, {blocks_by_shingles}))")


def _assign_remaining_tiles(members: DataFrame, stage_temp: Stage) -> DataFrame:
    """Return doc_id, cell and tile so each pair in a cell shares a tile unless both are *inner*.

    Inner members are the cell's largest cluster, or its distinctive members if there are more of
    those. Inner blocks are numbered after outer blocks, and a tile is a pair of blocks whose first
    block is outer.
    """
    counts = count("*").alias("n"), count_if("is_distinctive").alias("n_distinctive")
    main_expr = expr(
        "IF(max(n) >= sum(n_distinctive), max(struct(n, class)).class, NULL) AS main"
    )
    main_clusters = stage_temp(
        members.groupBy("cell", "class").agg(*counts).groupBy("cell").agg(main_expr)
    )
    is_inner = "coalesce(class = main, is_distinctive) AS is_inner"
    flagged = stage_temp(
        members.join(main_clusters.lookup, "cell").selectExpr("*", is_inner)
    ).rows
    aggs = _block_count("NOT is_inner").alias("n_outer"), _block_count(
        "is_inner"
    ).alias("n_inner")
    block_counts = stage_temp(flagged.groupBy("cell").agg(*aggs).filter("n_outer > 0"))
    doc_hash = "xxhash64(cell, doc_id)"
    block = f"IF(is_inner, n_outer + pmod({doc_hash}, n_inner), pmod({doc_hash}, n_outer)) AS block"
    other_block = (
        "explode(sequence(0, IF(is_inner, n_outer, n_outer + n_inner) - 1)) AS other"
    )
    tile = "least(block, other) * (n_outer + n_inner) + greatest(block, other) AS tile"
    block_pairs = (
        flagged.join(block_counts.lookup, "cell")
        .selectExpr("*", block, other_block)
        .filter("block != other")
    )
    return block_pairs.selectExpr("doc_id", "cell", tile)


def _links(
    tiles: DataFrame, doc_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each tile and emit edges to each component's smallest id."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        overlaps = intersection_sizes(
            shingles.flatten().to_numpy(), lengths_to_bounds(sizes)
        )
        is_similar = 100 * overlaps >= config.min_percent * (
            sizes[:, None] + sizes - overlaps
        )
        roots = ids[local_connected_components(len(ids), *np.nonzero(is_similar))]
        return pa.table({"left": ids[ids != roots], "right": roots[ids != roots]})

    by_tile = tiles.join(doc_shingles, "doc_id").groupBy("cell", "tile")
    return by_tile.applyInArrow(verify_tile, "left bigint, right bigint").distinct()
