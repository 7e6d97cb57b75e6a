"""Near-duplicate text detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first. The remaining texts get signatures from consistent weighted
sampling, and two texts are candidates if they match on a whole LSH band. Candidates are linked only
after their weighted Jaccard similarity is verified. Duplicate classes are the connected components
of these links, but most pairs in a large LSH bucket never need to be compared:

1. Each member is compared with the bucket's pivot (most central text), which links typical groups.
2. Outliers (members outside the bucket's largest class) are then compared with all other members,
   in bounded-size tiles that return only spanning links.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beaconlake.functions.expressions import total
from beaconlake.llm.components import (
    LINK_SCHEMA,
    connected_components,
    union_components,
    build_star_edges,
)
from beaconlake.llm.frames import (
    with_lookup_column,
    fingerprint,
    skew_safe_left_join,
    materialize_with_cleanup,
    text_or_empty,
    find_unused_column_name,
)
from beaconlake.llm.shingles import CorpusSize, compute_tfidf_vectors
from beaconlake.llm.tasks import sizes_to_offsets, flatten_list_array
from beaconlake.llm.weighted_minhash import (
    hash_bands,
    compute_minhash_signature,
    weighted_jaccard,
)
from beaconlake.operators.skew import salted_lookup_join

# Tolerance for single-precision weights, so that a similarity exactly at the threshold passes.
_EPSILON = 1e-6
# A tile's cost also grows with its text count, so each text counts as at least this many shingles.
_MIN_SHINGLES = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 25 bands of 5 samples, the false negative rate is one in 20,000 at a similarity of 0.8, and
    one in five billion at 0.9. ``block_shingles`` bounds task memory and does not affect results.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    samples_per_band: int = 5
    block_shingles: int = 200_000


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, kept)`` for each document in ``docs(doc_id, text)``.

    ``class_id`` is the smallest id reachable through exact and near duplicates, and ``kept`` marks
    that document. Case and punctuation are ignored. Null text is treated as empty, and a text
    without words matches only its exact duplicates. Rows that share an id count as one document,
    using the text with the lowest MD5. Rows with a null id are dropped. Other columns are not read.
    """
    is_kept = (col("doc_id") == col("class_id")).alias("kept")
    return _assign_classes(docs, config).select("doc_id", "class_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``find_duplicate_classes`` class, plus all rows with a null id."""
    is_kept = col("doc_id") == col("class_id")
    # The lookup holds only exceptions: documents to drop, and kept documents with multiple rows.
    exceptions = materialize_with_cleanup(
        _assign_classes(docs, config)
        .filter(~is_kept | (col("rows") > 1))
        .select(
            col("doc_id").alias("key"),
            struct(is_kept.alias("kept"), "key").alias("fact"),
        )
    )
    lookup_column = find_unused_column_name(docs, "exception")
    joined = with_lookup_column(docs, col("doc_id"), exceptions, lookup_column)
    exception = col(lookup_column)
    passthrough_rows = joined.filter(exception.isNull())
    if exceptions.filter("fact.kept").isEmpty():
        return passthrough_rows.drop(lookup_column)
    duplicate_id_rows = joined.filter(
        exception.kept & (exception.key == fingerprint(text_or_empty()))
    )
    return passthrough_rows.union(duplicate_id_rows.dropDuplicates(["doc_id"])).drop(
        lookup_column
    )


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, key, rows, class_id)``, where ``key`` is the text fingerprint."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        fingerprint(text_or_empty()).alias("key"),
        text_or_empty().alias("text"),
    )
    doc_stats = materialize_with_cleanup(
        texts.select("doc_id", "key", octet_length("text").alias("bytes"))
        .groupBy("doc_id")
        .agg(
            F.min("key").alias("key"),
            count("*").alias("rows"),
            F.max("bytes").alias("bytes"),
        )
    )
    num_rows, num_ids, text_bytes = doc_stats.agg(
        total("rows"), count("*"), total("bytes")
    ).first()
    if num_rows > num_ids:
        texts = _deduplicate_by_id(texts, doc_stats)
    canonical_ids = materialize_with_cleanup(
        doc_stats.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    )
    corpus_size = CorpusSize(canonical_ids.count(), text_bytes)
    vectors = materialize_with_cleanup(
        compute_tfidf_vectors(
            texts,
            corpus_size,
            canonical_ids,
            config.shingle_words,
            config.min_similarity,
        )
    )
    members = _build_lsh_buckets(vectors, config)
    pivot_components = connected_components(_pivot_links(members, vectors, config))
    extra_links = _link_unmatched_members(
        _with_class_id(members, pivot_components), vectors, config
    )
    components = connected_components(pivot_components.union(extra_links))
    classes = materialize_with_cleanup(
        _with_class_id(canonical_ids, components).select("key", "class_id")
    )
    return skew_safe_left_join(doc_stats, classes, ["key"])


def _deduplicate_by_id(texts: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Keep one row per id. Only duplicate ids are shuffled, and each task emits one row per id."""
    duplicate_ids = doc_stats.filter(col("rows") > 1).select(
        "doc_id", col("key").alias("least")
    )
    joined = skew_safe_left_join(
        texts, materialize_with_cleanup(duplicate_ids), ["doc_id"]
    )
    min_key = col("least")
    deduplicated = materialize_with_cleanup(
        joined.filter(col("key") == min_key).dropDuplicates(["doc_id"])
    )
    return joined.filter(min_key.isNull()).union(deduplicated).drop("least")


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc_id"))


def _build_lsh_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize ``(bucket, doc_id, shingles, pivot)`` for each LSH bucket's non-pivot members."""
    num_samples = config.bands * config.samples_per_band

    @arrow_udf("array<bigint>")
    def compute_band_hashes(keys: pa.Array, weights: pa.Array) -> pa.Array:
        signatures = (
            compute_minhash_signature(*vector, num_samples)
            for vector in _split_vectors(keys, weights)
        )
        return pa.array(
            [hash_bands(signature, config.bands) for signature in signatures],
            pa.list_(pa.int64()),
        )

    buckets = compute_band_hashes("keys", "weights").alias("bucket")
    num_shingles = size("keys").alias("shingles")
    with_buckets = materialize_with_cleanup(
        vectors.select("doc_id", "unshared", num_shingles, buckets)
    )
    entries = with_buckets.withColumn("bucket", explode("bucket"))
    # The text with the lowest unshared fraction is the likely source of the copies.
    pivot = min_by("doc_id", struct("unshared", "doc_id")).alias("pivot")
    bucket_stats = entries.groupBy("bucket").agg(pivot, count("*").alias("members"))
    pivots = materialize_with_cleanup(
        bucket_stats.filter(col("members") > 1).select("bucket", "pivot")
    )
    members = skew_safe_left_join(entries, pivots, ["bucket"]).filter(
        col("doc_id") != col("pivot")
    )
    return materialize_with_cleanup(
        members.select("bucket", "doc_id", "shingles", "pivot")
    )


def _pivot_links(
    members: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    @arrow_udf("double")
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_split_vectors(*left.flatten()), _split_vectors(*right.flatten()))
        return pa.array([weighted_jaccard(*a, *b) for a, b in pairs], pa.float64())

    vector_structs = vectors.select("doc_id", struct("keys", "weights"))
    pairs = materialize_with_cleanup(members.select("doc_id", "pivot").distinct())
    with_vectors = pairs.join(vector_structs.toDF("doc_id", "own"), "doc_id")
    vector_pairs = salted_lookup_join(
        with_vectors,
        vector_structs.toDF("pivot", "central"),
        ["pivot"],
        sample_from=pairs,
    )
    is_similar = verify_pairs("own", "central") >= config.min_similarity - _EPSILON
    return vector_pairs.filter(is_similar).select("doc_id", "pivot")


def _link_unmatched_members(
    members: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find links between classes that share a bucket but were not connected through its pivot.

    Each bucket is split into blocks: the first hold its outliers and the rest its largest class.
    Every pair of blocks forms a tile, unless both belong to the largest class.
    """

    def count_blocks(num_shingles: Column) -> Column:
        return ceil(num_shingles / config.block_shingles)

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, config.min_similarity - _EPSILON)

    class_stats = members.groupBy("bucket", "class_id").agg(
        F.sum(greatest("shingles", lit(_MIN_SHINGLES))).alias("size"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        max_by("class_id", struct("size", "class_id")).alias("largest"),
        count_blocks(F.sum("size") - F.max("size")).alias("outer"),
        count_blocks(F.max("size")).alias("inner"),
        bit_xor("roster").alias("roster"),
    )
    # The same texts often collide in several bands, so deduplicate buckets by membership.
    unresolved_buckets = materialize_with_cleanup(
        bucket_stats.filter(col("outer") > 0).dropDuplicates(["roster"]).drop("roster")
    )
    outlier_blocks = col("outer")
    inlier_blocks = col("inner")
    member_hash = xxhash64("doc_id", "bucket")
    is_outlier = col("class_id") != col("largest")
    block = when(is_outlier, pmod(member_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(member_hash, inlier_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + inlier_blocks).otherwise(outlier_blocks) - 1,
    )
    tile_assignments = (
        skew_safe_left_join(members, unresolved_buckets, ["bucket"])
        .filter(outlier_blocks.isNotNull())
        .withColumns({"straggles": is_outlier, "block": block})
        .withColumn("facing", explode(array_remove(paired_blocks, col("block"))))
        .withColumn("tile", xxhash64("bucket", sort_array(array("block", "facing"))))
        .select("tile", "doc_id", "class_id", "straggles")
    )
    # Tile sizes vary widely, so use range partitioning to avoid the skew of hash partitioning.
    tile_vectors = tile_assignments.join(
        vectors.drop("unshared"), "doc_id"
    ).repartitionByRange("tile")
    return tile_vectors.groupBy("tile").applyInArrow(link_tile, LINK_SCHEMA)


def _link_tile(tile: pa.Table, min_similarity: float) -> pa.Table:
    """Compare each outlier with the whole tile at once, and link the classes of similar texts."""
    keys, sizes = flatten_list_array(tile["keys"])
    weights = flatten_list_array(tile["weights"])[0].astype(float)
    offsets = sizes_to_offsets(sizes)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.add.reduceat(weights, offsets[:-1])
    labels = np.arange(len(sizes))
    dense = np.zeros(len(unique_keys))
    for row in np.flatnonzero(tile["straggles"].to_numpy()):
        row_slice = slice(offsets[row], offsets[row + 1])
        dense[key_indices[row_slice]] = weights[row_slice]
        intersection = np.add.reduceat(
            np.minimum(dense[key_indices], weights), offsets[:-1]
        )
        dense[key_indices[row_slice]] = 0
        matches = np.flatnonzero(
            intersection >= min_similarity * (totals + totals[row] - intersection)
        )
        labels = union_components(labels, matches, np.full(len(matches), row))
    class_ids = tile["class_id"].to_numpy()
    return build_star_edges(class_ids, class_ids[labels])


def _split_vectors(
    keys: pa.Array, weights: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    (all_keys, sizes), (all_weights, _) = flatten_list_array(keys), flatten_list_array(
        weights
    )
    return [
        (all_keys[a:b], all_weights[a:b]) for a, b in pairwise(sizes_to_offsets(sizes))
    ]
