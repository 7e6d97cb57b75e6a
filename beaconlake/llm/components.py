"""Connected components of a graph that is too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from beaconlake.llm.frames import skew_safe_left_join, materialize_with_cleanup
from beaconlake.llm.tasks import ship_library

LINK_SCHEMA = "node bigint, root bigint"


def connected_components(
    links: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Return a materialized ``(node, root)`` mapping from nodes to their component's smallest node.

    Roots get no row of their own. ``links`` is an edge list with two non-null node id columns; edge
    direction and duplicates don't matter. Each task reduces its edges to stars, then pointer
    jumping repeats until all stars are disjoint. The edge count never grows. Edges are reduced
    locally and then partitioned by their larger endpoint, so large components and high-degree
    nodes are spread across all tasks.
    """
    ship_library(links.sparkSession)
    # Edges often come from Python code. Materialize them first, or each task needs two workers.
    forest = materialize_with_cleanup(
        materialize_with_cleanup(links.toDF("node", "root")).mapInArrow(
            _reduce_edge_batches, LINK_SCHEMA
        )
    )
    while True:
        num_partitions = max(1, math.ceil(forest.count() / links_per_task))
        partitioned_df = forest.withColumn(
            "part", pmod(xxhash64("node"), lit(num_partitions))
        )
        forest = materialize_with_cleanup(
            partitioned_df.groupBy("part").applyInArrow(_reduce_edges, LINK_SCHEMA)
        )
        if num_partitions == 1:
            return forest
        parents = materialize_with_cleanup(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "higher")
        )
        joined_df = materialize_with_cleanup(
            skew_safe_left_join(forest, parents, ["root"])
        )
        num_edges, num_jumps = joined_df.agg(count("*"), count("higher")).first()
        if not num_jumps and num_edges == parents.count():
            return forest
        forest = joined_df.select("node", coalesce("higher", "root").alias("root"))


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components joined by edges. ``labels`` maps each index to its component's smallest."""
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a minimal ``LINK_SCHEMA`` edge list with the same connectivity as the input edges."""
    nodes, inverse = np.unique(
        np.concatenate([left, right]).astype(np.int64), return_inverse=True
    )
    roots = nodes[
        union_components(
            np.arange(len(nodes)), inverse[: len(left)], inverse[len(left) :]
        )
    ]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _reduce_edges(links: pa.Table) -> pa.Table:
    return build_star_edges(links["node"].to_numpy(), links["root"].to_numpy())


def _reduce_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _reduce_edges(pa.table(batch)).to_batches()
