"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths when attention is masked at document boundaries. Pieces are processed longest
first, and each is assigned to the sequence that minimises the weighted norm of the three residual
capacities (the norm-based heuristic of Panigrahy et al., 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beaconlake.llm.frames import (
    with_lookup_column,
    materialize_with_cleanup,
    find_unused_column_name,
)
from beaconlake.llm.tasks import ship_library

_PLACEMENT_SCHEMA = "key bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weights of the three residual capacities.

    ``attention`` is a fraction of the attention cost of a single document that fills the sequence.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in a sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_bucket: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces_df(doc_id, piece, length, ...)``.

    Offsets start at 0 and leave no gaps. Pieces are hashed into buckets (the ``lot`` column) of about
    ``pieces_per_bucket`` rows, so each bucket has the length distribution of the whole corpus.
    Buckets are packed in parallel, which wastes about half a sequence per bucket. If a skewed id,
    including null, fills a bucket to over twice that size, the bucket's rows are redistributed
    across all buckets.

    Pieces of equal length are placed in id order, and duplicate rows get separate placements.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Other columns are preserved and
    joined to the placements afterwards, so memory use per bucket does not depend on row width.
    Raises ``ValueError`` if any length is null, negative or greater than ``capacity.longest_piece``.
    """
    ship_library(pieces_df.sparkSession)
    row_id_col, placement_col = (
        find_unused_column_name(pieces_df, name) for name in ("serial", "place")
    )
    indexed_df = pieces_df.withColumn(row_id_col, monotonically_increasing_id())
    materialized_df = materialize_with_cleanup(indexed_df.drop("sequence_id", "offset"))
    valid_count_expr = count_if(col("length").between(0, capacity.longest_piece))
    total_count, valid_count = materialized_df.agg(count("*"), valid_count_expr).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces fit no sequence of {capacity}"
        )

    n_buckets = max(1, math.ceil(total_count / pieces_per_bucket))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        sorted_bucket = bucket.sort_by([*sort_keys, ("serial", "ascending")])
        sequence_indices, offsets = best_fit(
            sorted_bucket["length"].to_numpy(), capacity
        )
        sequence_ids = sequence_indices * n_buckets + bucket["lot"][0].as_py()
        return pa.table(
            {
                "key": sorted_bucket["serial"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    projected_df = materialized_df.select(
        "doc_id", "piece", "length", col(row_id_col).alias("serial")
    )
    bucket_by_id = pmod(xxhash64("doc_id", "piece", "length"), lit(n_buckets))
    bucket_by_row = pmod(xxhash64("serial"), lit(n_buckets))
    bucket_sizes_df = (
        projected_df.select(bucket_by_id.alias("key"))
        .groupBy("key")
        .agg(count("*").alias("fact"))
    )
    skew_flagged_df = with_lookup_column(
        projected_df,
        bucket_by_id,
        materialize_with_cleanup(
            bucket_sizes_df.filter(col("fact") > 2 * pieces_per_bucket)
        ),
        "crowded",
    )
    bucket_id = when(col("crowded").isNull(), bucket_by_id).otherwise(bucket_by_row)
    bucketed_df = skew_flagged_df.withColumn("lot", bucket_id).drop("crowded")
    placements_df = bucketed_df.groupBy("lot").applyInArrow(
        pack_bucket, _PLACEMENT_SCHEMA
    )
    lookup_df = materialize_with_cleanup(
        placements_df.select("key", struct("sequence_id", "offset").alias("fact"))
    )
    return (
        with_lookup_column(materialized_df, col(row_id_col), lookup_df, placement_col)
        .select("*", f"{placement_col}.*")
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences. Requires the ``ids`` column.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of the pieces in order,
    which a data loader uses to build the attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence index and offset."""
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    residuals = np.tile(limits[:, None], len(lengths))
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]])
        candidates = np.flatnonzero((residuals[:, :n_sequences] >= demand).all(axis=0))
        if len(candidates):
            remaining = (residuals[:, candidates] - demand).astype(float)
            best_sequence = candidates[np.argmin(weights @ remaining**2)]
        else:
            best_sequence = n_sequences
            n_sequences = n_sequences + 1
        sequence_indices[piece_index], offsets[piece_index] = (
            best_sequence,
            capacity.tokens - residuals[0, best_sequence],
        )
        residuals[:, best_sequence] -= demand[:, 0]
    return sequence_indices, offsets
