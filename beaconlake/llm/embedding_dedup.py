"""Near-duplicate detection for embeddings, based on SemDeDup (Abbas et al., 2023).

Identical vectors are deduplicated, the rest are assigned to k-means cells, and cosine similarities
are computed by matrix multiplication within each cell. A vector near a boundary is also replicated
to the neighbouring cell, so that matches across the boundary are not missed. Large cells are split
into blocks, and each pair of blocks (a tile) is processed as a separate task. Tiles return match
counts and spanning edges rather than all matching pairs. A dense cluster of near duplicates (a
core) lies close to its centroid, so its internal links are known without pairwise comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from beaconlake.folders import create_empty_df
from beaconlake.functions.expressions import is_finite
from beaconlake.llm.cells import Cells, ClusteringConfig, normalize_vectors
from beaconlake.llm.components import connected_components, union_components
from beaconlake.llm.frames import skew_safe_left_join, materialize_with_cleanup
from beaconlake.llm.tasks import (
    flatten_list_array,
    sizes_to_parent_indices,
    ship_library,
)

_TILE_RESULT_SCHEMA = "node bigint, root bigint, partners bigint"
_MATMUL_BATCH_ROWS = 256


def find_duplicate_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    clustering: ClusteringConfig = ClusteringConfig(),
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` per row of ``embeddings(vec_id, embedding)``.

    Two vectors are linked if their cosine similarity, in double precision, is at least
    ``min_cosine``. ``component_id`` is the smallest id in the connected component, and the row with
    that id is marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id have no links and are
    kept. Duplicate rows link to each other; otherwise ids must be unique. Other columns are not read.
    """
    ship_library(embeddings.sparkSession)
    vector = col("embedding")
    keyed_df = embeddings.select(
        col("vec_id").cast("bigint"),
        when(
            col("vec_id").isNotNull() & _is_valid_vector(vector),
            _fingerprint_vector(vector),
        ).alias("key"),
        vector.alias("vector"),
    )
    distinct_df = materialize_with_cleanup(
        keyed_df.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    links_df = _find_similarity_links(distinct_df, min_cosine, clustering, block_rows)
    link_counts_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    components_df = connected_components(links_df.select("node", "root"))
    lookup_df = materialize_with_cleanup(
        distinct_df.join(link_counts_df, "node", "left")
        .join(components_df, "node", "left")
        .select(
            "key",
            (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return skew_safe_left_join(keyed_df.drop("vector"), lookup_df, ["key"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: value.isNotNull() & is_finite(value))
    return all_finite & exists(vector, lambda value: value != 0)


def _fingerprint_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for exact deduplication."""
    return array(xxhash64(vector), xxhash64(lit(1), vector))


def _find_similarity_links(
    distinct_df: DataFrame,
    min_cosine: float,
    clustering: ClusteringConfig,
    block_rows: int,
) -> DataFrame:
    """Materialize a node's link count and a spanning edge for each tile or core where it has links."""
    spark = distinct_df.sparkSession
    if distinct_df.isEmpty():
        return create_empty_df(spark, _TILE_RESULT_SCHEMA)
    broadcast_cells = spark.sparkContext.broadcast(
        Cells.fit(distinct_df, min_cosine, clustering)
    )

    @arrow_udf("struct<home: int, core: boolean, cells: array<int>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return broadcast_cells.value.visits(vectors)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    assignments_df = distinct_df.select(
        "node", "copies", "vector", assign_cells("vector").alias("visits")
    )
    placed = materialize_with_cleanup(
        assignments_df.select("node", "copies", "vector", "visits.*")
    )
    tiles = _tiled(placed, block_rows).groupBy("cell", "width", "low", "high")
    return materialize_with_cleanup(
        tiles.applyInArrow(compare_tile, _TILE_RESULT_SCHEMA).union(
            _build_core_links(placed)
        )
    )


def _build_core_links(placed: DataFrame) -> DataFrame:
    members_df = placed.filter("core").select("home", "node", "copies")
    cores_df = members_df.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    joined_df = skew_safe_left_join(
        members_df, materialize_with_cleanup(cores_df), ["home"]
    )
    return joined_df.select(
        "node", "root", (col("all") - col("copies")).alias("partners")
    )


def _tiled(placed: DataFrame, block_rows: int) -> DataFrame:
    """Explode the vectors into one row per vector and tile, with the vector's ``block`` index.

    A cell's blocks are ordered by role: regular vectors, core vectors, then replicas from other
    cells. Every pair of blocks forms a tile, except core-core and replica-replica pairs.
    """
    role, offsets = col("role"), col("ends")
    members_df = placed.withColumn("cell", explode("cells")).withColumn(
        "role", when(col("cell") != col("home"), 2).otherwise(col("core").cast("int"))
    )
    n_regular, n_core, n_replica = (
        ceil(count_if(role == role_id) / block_rows) for role_id in range(3)
    )
    block_bounds = array(
        lit(0), n_regular, n_regular + n_core, n_regular + n_core + n_replica
    )
    start, end = offsets[role], offsets[role + 1]
    paired_blocks = when(role == 0, _range_array(offsets[0], offsets[3])).otherwise(
        concat(_range_array(offsets[0], start), _range_array(end, offsets[3]))
    )
    return (
        skew_safe_left_join(
            members_df,
            materialize_with_cleanup(
                members_df.groupBy("cell").agg(block_bounds.alias("ends"))
            ),
            ["cell"],
        )
        .withColumn("block", start + pmod(xxhash64("node", "cell"), end - start))
        .withColumn("facing", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .withColumn("width", size("vector"))
        .drop("core", "role", "ends", "facing")
    )


def _range_array(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare the vectors whose home cell is the tile's cell against all vectors in the tile.

    Each pair is counted in only one tile. If both vectors are replicated to each other's home cell,
    the pair is counted in the cell with the lower id.
    """
    cell, dimension, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "width", "low", "high")
    )
    nodes, copies, home_cells, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "block")
    )
    unit_vectors = normalize_vectors(tile["vector"], dimension)
    assigned_cells, cell_counts = flatten_list_array(tile["cells"])
    assignment_keys = sizes_to_parent_indices(cell_counts) << 32 | assigned_cells
    sum_by_node = partial(np.bincount, minlength=len(nodes))
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes))
    home_indices = np.flatnonzero(home_cells == cell)
    for start in range(0, len(home_indices), _MATMUL_BATCH_ROWS):
        batch_indices = home_indices[start : start + _MATMUL_BATCH_ROWS]
        batch_positions, right = np.nonzero(
            unit_vectors[batch_indices] @ unit_vectors.T >= min_cosine
        )
        left = batch_indices[batch_positions]
        pair_mask = (home_cells[right] != cell) | (left < right)
        pair_mask &= (low_block == high_block) | (blocks[left] != blocks[right])
        from_lower_cell = home_cells[right] < cell
        pair_mask[from_lower_cell] &= ~np.isin(
            (left << 32 | home_cells[right])[from_lower_cell], assignment_keys
        )
        left, right = left[pair_mask], right[pair_mask]
        link_counts += sum_by_node(left, copies[right]) + sum_by_node(
            right, copies[left]
        )
        labels = union_components(labels, left, right)
    result = {
        "node": nodes,
        "root": nodes[labels],
        "partners": link_counts.astype(np.int64),
    }
    return pa.table(result).filter(link_counts > 0)
