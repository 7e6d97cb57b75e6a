import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from beaconlake.llm.frames import partition_by_range
from beaconlake.llm.queries import shard_placements
from beaconlake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    add_region,
    write_shards,
)
from tests.llm import corpus

NUM_KEYS = 60_000
TREE = build_uniform_tree(12, shards_per_rack=2, racks_per_region=3)


def count_key_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    assigned_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(col("id"), tree) for tree in (old_tree, new_tree))
    )
    counts = assigned_df.toDF("old", "new").groupBy("old", "new").count()
    return {(old, new): count for old, new, count in counts.collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 4) for shard in TREE]
    sizes = Counter(
        {
            old: count
            for (old, _), count in count_key_moves(spark, tree, tree[::-1]).items()
        }
    )
    assert sum(sizes.values()) == NUM_KEYS
    for shard in tree:
        assert sizes[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 18, rel=0.06
        )


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    for old, new in count_key_moves(
        spark, TREE, [replace(TREE[0], weight=3), *TREE[1:]]
    ):
        diverging_depths = [
            depth
            for depth in (1, 2, 3)
            if TREE[old].path[:depth] != TREE[new].path[:depth]
        ]
        assert (
            not diverging_depths
            or TREE[new].path[: diverging_depths[0]]
            == TREE[0].path[: diverging_depths[0]]
        )


def test_reweighting_within_rack_moves_keys_only_within_rack(spark):
    reweighted_tree = [
        replace(TREE[0], weight=1.5),
        replace(TREE[1], weight=0.5),
        *TREE[2:],
    ]
    assert {
        move
        for move in count_key_moves(spark, TREE, reweighted_tree)
        if move[0] != move[1]
    } == {(1, 0)}


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    move_counts = count_key_moves(spark, build_uniform_tree(40), build_uniform_tree(41))
    moved = {move: count for move, count in move_counts.items() if move[0] != move[1]}
    assert {new for _, new in moved} == {40}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 41, rel=0.1)


@pytest.mark.parametrize("count, added", [(1, 1), (7, 1), (23, 6)])
def test_add_region_moves_no_keys_between_existing_shards(spark, count, added):
    tree = build_uniform_tree(count)
    move_counts = count_key_moves(spark, tree, add_region(tree, "annex", added))
    moved = {
        move: key_count for move, key_count in move_counts.items() if move[0] != move[1]
    }
    assert {new for _, new in moved} == set(range(count, count + added))
    assert sum(moved.values()) == pytest.approx(
        NUM_KEYS * added / (count + added), rel=0.05
    )
    with pytest.raises(ValueError):
        add_region(tree, tree[0].region)


def test_slots_do_not_depend_on_partitioning(spark, configure):
    df = spark.range(3000).toDF("doc_id")
    expected = sorted(assign_shards(df, TREE).collect())
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(assign_shards(df.repartition(5), TREE).collect()) == expected


@pytest.mark.usefixtures("unmerged_partitions")
def test_hot_ids_are_split_across_range_partitions_without_changing_slots(
    spark, configure
):
    id_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS doc_id"
    df = spark.range(0, 3000, 1, 20).selectExpr(id_expr)

    def collect_assignments():
        return assign_shards(df, TREE).sort("shard", "slot").collect()

    baseline = collect_assignments()
    configure("spark.beaconlake.hotKeyRows", 50)
    assert collect_assignments() == baseline
    assert_contiguous_slots(baseline)
    sizes = partition_by_range(df, ["doc_id"], "stripe").groupBy("stripe").count()
    assert max(size for _, size in sizes.collect()) < 600


def test_edge_case_rows_and_hot_key_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"source {doc_id}") for doc_id in range(300)
    ]
    rows += [(None, None), (None, None), (7, "hot"), (8, ""), (9, "long " * 200_000)]
    docs = corpus.with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, source string")
    )
    assigned_df = assign_shards(
        docs.withColumn("slot", lit("old")), TREE, key=col("source")
    )
    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=50)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    actual = stored_df.collect()
    assert Counter((row.doc_id, row.source) for row in actual) == Counter(rows)
    assert len({row.shard for row in actual if row.source == "hot"}) == 1
    assert_contiguous_slots(actual)
    assert corpus.preserves_clashing_columns(stored_df)
    assert assign_shards(docs.limit(0), TREE).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "b", 0)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), tree)


def test_shard_placements_query_assigns_every_document(spark, medium_data):
    actual = corpus.index_by_id(shard_placements(spark, medium_data))
    for doc in corpus.read_stored_rows(medium_data, "documents"):
        row, content = actual[doc["doc_id"]], doc["text"].encode()
        assert row[1:4] == (len(content) + 16, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 40)
    assert {row.shard for row in actual.values()} == set(range(40))
    assert_contiguous_slots(actual.values())
