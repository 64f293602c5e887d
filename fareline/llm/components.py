"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from fareline.llm.arrays import local_connected_components
from fareline.llm.staging import Stage, Staged, scratch

# Contract the graph until at most this many edges remain.
FINAL_LINK_LIMIT = 200_000


def connected_components(edges: Staged, stage_result: Stage) -> Staged:
    """Label each node in ``edges`` (left, right) with its ``component``, the min reachable node.

    Each iteration merges every node into its neighbour with the smallest hash, which shrinks the
    graph by a constant factor regardless of its diameter. Even high-degree nodes need only a
    partial aggregation.
    """
    with scratch(edges.rows.sparkSession) as stage_temp:
        mappings = []
        while edges.n_rows > FINAL_LINK_LIMIT:
            mappings.append(
                stage_temp(_choose_representatives(edges.rows, len(mappings))).rows
            )
            edges = stage_temp(_contract_edges(edges.rows, mappings[-1]))
        components = edges.rows.coalesce(1).mapInArrow(
            _resolve_local_components, "node bigint, leader bigint"
        )
        for mapping in reversed(mappings):
            resolved = components.selectExpr("node AS leader", "leader AS final")
            joined = mapping.join(resolved, "leader", "left")
            components = stage_temp(
                joined.selectExpr("node", "nvl(final, leader) AS leader")
            ).rows
        if mappings:
            min_nodes = stage_temp(
                components.groupBy("leader").agg(F.min("node").alias("smallest"))
            )
            components = components.join(min_nodes.rows, "leader").select(
                "node", "smallest"
            )
        return stage_result(components.toDF("node", "component"))


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = "explode(array(left, right))"
    neighbours = edges.selectExpr("*", f"{endpoints} AS node").selectExpr(
        "node", f"{endpoints} AS other"
    )
    priority = xxhash64(lit(iteration), "other")
    return neighbours.groupBy("node").agg(min_by("other", priority).alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = edges.join(representatives.toDF(endpoint, f"new_{endpoint}"), endpoint)
    non_loop_edges = edges.filter("new_left != new_right")
    return non_loop_edges.selectExpr(
        "least(new_left, new_right) AS left", "greatest(new_left, new_right) AS right"
    ).distinct()


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["left"], batch["right"]]).ravel() for batch in batches
    ]
    nodes, node_indices = np.unique(
        np.concatenate([np.empty(0, np.int64), *endpoints]), return_inverse=True
    )
    roots = local_connected_components(
        len(nodes), node_indices[0::2], node_indices[1::2]
    )
    yield pa.record_batch({"node": nodes, "leader": nodes[roots]})
