import math
from collections import Counter

import duckdb
import numpy as np

from beaconlake.llm import embedding_dedup
from beaconlake.llm.cells import ClusteringConfig
from beaconlake.llm.embedding_dedup import find_duplicate_embeddings
from beaconlake.llm.queries import embedding_duplicates
from beaconlake.llm.statements import EMBEDDING_DUPLICATES_SQL
from tests.llm import corpus
from tests.llm.corpus import index_by_id

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def test_tiling_counts_each_edge_once_in_skewed_cell(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(700, 6))
    loose_cluster = base_vectors[0] + 0.25 * rng.normal(size=(350, 6))
    tight_cluster = base_vectors[1] + 0.08 * rng.normal(size=(400, 6))
    vectors = np.concatenate(
        [
            base_vectors,
            loose_cluster,
            tight_cluster,
            base_vectors[:50],
            base_vectors[[3] * 40],
        ]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    roots = corpus.reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    exact_config = ClusteringConfig(deviations=math.inf)
    actual = find_duplicate_embeddings(
        table(spark, vectors), clustering=exact_config, block_rows=100
    ).collect()
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert sorted(actual) == expected


def test_skips_pairwise_comparison_within_near_duplicate_cluster(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_tiled = embedding_dedup._tiled
    tiled_row_counts = []
    near_duplicates = rng.normal(size=64) + 0.01 * rng.normal(size=(10_000, 64))

    def spy_tiled(*args):
        tiled_df = original_tiled(*args)
        tiled_row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "_tiled", spy_tiled)
    vectors_df = table(
        spark, np.concatenate([near_duplicates, rng.normal(size=(2000, 64))])
    )
    actual = Counter(
        row[1:3]
        for row in find_duplicate_embeddings(vectors_df, block_rows=200).collect()
    )
    assert actual[9999, 0] == 10_000 and len(actual) == 2001
    # Tiling within the cluster would replicate each of its vectors 50 times.
    assert tiled_row_counts[0] < 250_000


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(6000, 64)))
    noise = rng.normal(size=(6000, 64))
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(6000) < 5000, 0.9501, 0.9499)[:, None]
    neighbors = cosines * originals + np.sqrt(1 - cosines**2) * orthogonal
    actual = index_by_id(
        find_duplicate_embeddings(table(spark, np.concatenate([originals, neighbors]))),
        "n_links",
    )
    assert np.mean([actual[vec_id] for vec_id in range(5000)]) >= 0.99
    assert not any(actual[vec_id] for vec_id in range(5000, 6000))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1e-200, 1e-200]), (21, [1e200, 1e200]), (22, [1.0, 1.0, 0.0])]
    rows += [(None, [1.0, 1.0]), (23, [-1.0, 2.0]), (23, [-1.0, 2.0])]
    result_df = find_duplicate_embeddings(
        corpus.with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_opposite_vectors(spark):
    assert find_duplicate_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    result_df = find_duplicate_embeddings(
        table(spark, np.array([[1.0, 0.0], [-1.0, 0.0]]))
    )
    assert index_by_id(result_df, "n_links") == {0: 0, 1: 0}


def test_embedding_duplicates_matches_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(EMBEDDING_DUPLICATES_SQL).fetchall()
    assert sorted(embedding_duplicates(spark, medium_data).collect()) == sorted(
        expected
    )
