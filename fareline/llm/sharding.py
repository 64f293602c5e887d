"""Sharding by hierarchical weighted rendezvous hashing (based on Weil et al., "CRUSH", 2006).

Each row is routed from the root through a region and a rack to a shard. At each level, every child
is scored with an exponential variate derived from a hash of the row key and the child's name,
divided by its subtree weight, and the lowest score is selected. Selection probability is therefore
proportional to weight, and a child's score is independent of its siblings: no row moves between two
subtrees whose weights are unchanged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from fareline.functions.names import quoted, string_literal
from fareline.llm.corpus import exponential_draw
from fareline.llm.prefix_sums import with_preceding_sum

_LEVELS = 3
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. A shard with weight 0 is drained and receives no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, ...]:
        """The node names from the root to this shard."""
        return self.region, self.rack, str(self.number)


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    If all regions are full, an added shard starts a new region and rows move only to that shard.
    Otherwise it also increases its rack and region weights, and rows move only into that region.
    """
    rack_ids = (shard_id // shards_per_rack for shard_id in range(n_shards))
    return [
        Shard(
            shard_id,
            f"region-{rack_id // racks_per_region}",
            f"rack-{rack_id % racks_per_region}",
        )
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys are assigned like any other value."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("weights must be finite and not negative")
    active_shards = sorted(
        (shard for shard in layout if shard.weight), key=lambda shard: shard.number
    )
    if not active_shards:
        raise ValueError("at least one shard must have weight")

    def score_child(child: Column) -> Column:
        return struct(
            exponential_draw(key, child["name"]) / child["weight"], child["node"]
        )

    node = lit(0)
    for depth in range(_LEVELS):
        best_child = array_min(
            transform(expr(_children_literal(active_shards, depth))[node], score_child)
        )
        node = best_child.cast("struct<draw: double, node: int>")["node"]
    return expr(f"array({', '.join(str(shard.number) for shard in active_shards)})")[
        node
    ]


def _children_literal(shards: Sequence[Shard], depth: int) -> str:
    """Build a SQL array of the children of each node at ``depth``, indexed from 0 per level."""
    weights = defaultdict(float)
    for shard in shards:
        weights[shard.path[: depth + 1]] += shard.weight
    children_by_parent = defaultdict(list)
    for node, (path, weight) in enumerate(weights.items()):
        name = string_literal("/".join(path))
        children_by_parent[path[:-1]].append(
            f"struct({node} AS node, {name} AS name, {weight!r}D AS weight)"
        )
    return (
        "array("
        + ", ".join(
            f"array({', '.join(children)})" for children in children_by_parent.values()
        )
        + ")"
    )


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    key: Column | str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    The shard depends only on the key and layout; use the text as the key to co-locate duplicates.
    Slots follow a hash of ``doc_id`` and ``seed``, so each shard is read in shuffled order. Rows
    with the same id, such as a document's epochs, are all kept and spread far apart. Rows with a
    null id are also kept and are hashed by content. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    columns = [
        quoted(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    shard = coalesce(shard_for_key(key, layout), lit(-1))
    sharded_df = docs.select(
        struct(*columns).alias("row"), shard.alias("shard"), "doc_id"
    )
    agg_exprs = count("*").alias("size"), count_if(isnull("doc_id")).alias("unnamed")
    shard_stats = sharded_df.groupBy("shard").agg(*agg_exprs).collect()
    shard_sizes = {row.shard: row.size for row in shard_stats}

    # Hash the content only if there are null ids, so block counts can otherwise skip the text.
    has_null_ids = lit(any(row.unnamed for row in shard_stats))
    content = when(has_null_ids & isnull("doc_id"), to_json("row"))
    ranked_df = sharded_df.withColumn("rank", xxhash64(lit(seed), "doc_id", content))
    block = pmod("rank", lit(math.isqrt(max(shard_sizes.values(), default=0)) + 1))
    order_by = [
        "rank",
        *(f"row.{name}" for name in ("doc_id", "text") if name in docs.columns),
    ]
    indexed_df = with_preceding_sum(ranked_df, "shard", block, order_by, lit(1))
    return indexed_df.select(
        "row.*", "shard", _permute_slots(col("preceding"), shard_sizes).alias("slot")
    )


def _permute_slots(position: Column, shard_sizes: Mapping[int, int]) -> Column:
    """Permute the positions within each ``shard`` so that adjacent rows end up far apart.

    Positions are multiplied by a stride, modulo the shard size. The stride is close to the golden
    section of the size, which spreads consecutive positions evenly, and coprime with the size, so
    every slot is used exactly once.
    """

    def find_stride(size: int) -> int:
        candidates = range(round(size * _GOLDEN_SECTION), size + 1)
        return next(stride for stride in candidates if math.gcd(stride, size) == 1)

    map_entries = ", ".join(
        f"{shard}, array({find_stride(size)}L, {size}L)"
        for shard, size in shard_sizes.items()
    )
    stride_and_size = expr(
        f"CAST(map({map_entries}) AS map<int, array<bigint>>)[shard]"
    )
    return (
        position.cast("decimal(19, 0)") * stride_and_size[0] % stride_and_size[1]
    ).cast("bigint")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new path in slot order, partitioned as ``shard=<n>/part=<n>/``.

    Each part holds ``rows_per_file`` consecutive slots, so a shard can be written in parallel.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
