"""Spherical k-means clustering that groups similar vectors into Voronoi cells for comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, mode, size

from beaconlake.llm.frames import materialize_with_cleanup, uniform_hash
from beaconlake.llm.tasks import (
    flatten_list_array,
    sizes_to_parent_indices,
    sizes_to_local_indices,
    to_list_array,
)

_SUM_SCHEMA = "cell bigint, vector array<double>"
_MAX_PRODUCTS_PER_BLOCK = 1 << 21
_EPSILON = 1e-9


@dataclass(frozen=True)
class ClusteringConfig:
    """Settings for fitting the cells and probing neighboring cells.

    ``n`` vectors get ``sqrt(n) / 2`` cells, capped so that the centroids hold at most
    ``max_centroid_values`` values. Fitting runs ``iterations`` passes over a sample of about
    ``samples_per_cell`` vectors per cell. A vector probes the cells whose boundary is within
    ``deviations`` standard deviations of where a match could be; infinity guarantees full recall.
    """

    samples_per_cell: int = 64
    iterations: int = 4
    max_centroid_values: int = 1 << 24
    deviations: float = 4.0


@dataclass(frozen=True)
class Cells:
    """Unit centroids and the distance from a cell's boundary within which a vector probes it.

    A cell's core lies within half the threshold angle of its centroid, so all core pairs match.
    """

    centroids: np.ndarray
    margin: float
    core_cosine: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, min_cosine: float, config: ClusteringConfig
    ) -> Cells:
        """Fit cells to ``vectors(node, vector)``, which must be materialized and non-empty."""
        count, dim = vectors.agg(F.count("*"), mode(size("vector"), True)).first()
        num_cells = max(
            1, min(math.isqrt(count) // 2, config.max_centroid_values // dim)
        )
        hashed_df = vectors.select(uniform_hash("node").alias("draw"), "vector")
        sample_df = materialize_with_cleanup(
            hashed_df.filter(col("draw") < num_cells * config.samples_per_cell / count)
        )
        seeds = sample_df.orderBy("draw").limit(num_cells).toArrow()
        centroids = normalize_vectors(seeds["vector"], dim)
        for _ in range(config.iterations):
            centroids = _deduplicate_centroids(
                _update_centroids(sample_df, centroids), min_cosine
            )
        # If two matching vectors are in different cells, one is within half their distance of the
        # boundary. Only the component normal to the boundary matters, and it is small when the
        # effective dimension is high.
        projection_factor = min(
            1.0, config.deviations / math.sqrt(_estimate_effective_dimension(centroids))
        )
        margin = projection_factor * math.sqrt(2 - 2 * min_cosine) / 2
        return cls(
            centroids, margin + _EPSILON, math.sqrt((1 + min_cosine) / 2) + _EPSILON
        )

    def visits(self, vectors: pa.Array) -> pa.StructArray:
        """Return each vector's nearest cell (``home``), whether it is in that cell's ``core``, and
        the ``cells`` to probe, including the nearest.
        """
        assignments = []
        max_similarities = []
        probe_cells = []
        probe_counts = []
        for _, scores in _iter_centroid_similarities(vectors, self.centroids):
            nearest = scores.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * self.centroids[nearest] @ self.centroids.T, 0)
            )
            probe_mask = (
                scores.max(axis=1, keepdims=True) - scores
                <= self.margin * centroid_distances + 1e-12
            )
            assignments.append(nearest)
            max_similarities.append(scores.max(axis=1))
            probe_cells.append(np.nonzero(probe_mask)[1])
            probe_counts.append(probe_mask.sum(axis=1))
        probe_lists = to_list_array(
            np.concatenate(probe_cells).astype(np.int32), np.concatenate(probe_counts)
        )
        nearest = pa.array(np.concatenate(assignments), pa.int32())
        has_expected_dim = vectors.value_lengths().to_numpy() == self.centroids.shape[1]
        is_core = pa.array(
            has_expected_dim & (np.concatenate(max_similarities) >= self.core_cosine)
        )
        return pa.StructArray.from_arrays(
            [nearest, is_core, probe_lists], ["home", "core", "cells"]
        )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then pad or truncate them to ``dim`` columns."""
    values, sizes = flatten_list_array(vectors)
    rows = sizes_to_parent_indices(sizes)
    columns = sizes_to_local_indices(sizes)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.full(len(sizes), np.finfo(float).smallest_subnormal)
    np.maximum.at(max_abs, rows, np.abs(values, dtype=float))
    scaled = values / max_abs[rows]
    scaled /= np.maximum(np.sqrt(np.bincount(rows, scaled**2, len(sizes))), 1.0)[rows]
    matrix = np.zeros((len(sizes), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = scaled[in_bounds]
    return matrix


def _iter_centroid_similarities(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of unit vectors with their cosine similarities to all centroids."""
    block_size = max(1, _MAX_PRODUCTS_PER_BLOCK // max(centroids.shape))
    for start in range(0, len(vectors), block_size):
        unit_vectors = normalize_vectors(
            vectors[start : start + block_size], centroids.shape[1]
        )
        yield unit_vectors, unit_vectors @ centroids.T


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of spherical k-means, dropping empty cells."""
    broadcast_centroids = sample_df.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]

    def sum_by_cell(cell_ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
        unique_ids, inverse = np.unique(cell_ids, return_inverse=True)
        sums = np.zeros((len(unique_ids), dim))
        np.add.at(sums, inverse, vectors)
        return pa.table(
            {
                "cell": unique_ids,
                "vector": to_list_array(sums.ravel(), [dim] * len(sums)),
            }
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit_vectors, scores in _iter_centroid_similarities(
                batch["vector"], broadcast_centroids.value
            ):
                yield from sum_by_cell(scores.argmax(axis=1), unit_vectors).to_batches()

    def merge_partial_sums(sums: pa.Table) -> pa.Table:
        values, _ = flatten_list_array(sums["vector"])
        return sum_by_cell(sums["cell"].to_numpy(), values.reshape(-1, dim))

    partial_sums = sample_df.select("vector").mapInArrow(
        compute_partial_sums, _SUM_SCHEMA
    )
    sums = (
        partial_sums.groupBy("cell")
        .applyInArrow(merge_partial_sums, _SUM_SCHEMA)
        .toArrow()
        .sort_by("cell")
    )
    broadcast_centroids.unpersist()
    new_centroids = normalize_vectors(sums["vector"], dim)
    return (
        new_centroids[new_centroids.any(axis=1)]
        if new_centroids.any()
        else np.eye(1, dim)
    )


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop each centroid whose cosine similarity to an earlier one is at least ``min_cosine``.

    Otherwise, a large group of near-duplicates would get many cells and each would probe them all.
    """
    block_size = max(1, _MAX_PRODUCTS_PER_BLOCK // len(centroids))
    duplicate_masks = [
        np.tril(
            centroids[start : start + block_size] @ centroids[: start + block_size].T
            >= min_cosine,
            start - 1,
        ).any(1)
        for start in range(0, len(centroids), block_size)
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def _estimate_effective_dimension(points: np.ndarray) -> float:
    """Estimate the points' effective dimension as the participation ratio of their covariance.

    Small samples underestimate it, which only widens the margin.
    """
    centred = points - points.mean(axis=0)
    variances = np.linalg.svd(centred, compute_uv=False) ** 2
    return (
        variances.sum() ** 2 / (variances**2).sum() if variances.sum() > 1e-12 else 1.0
    )
