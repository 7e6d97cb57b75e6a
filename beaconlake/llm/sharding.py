"""Assign rows to shards using a weighted hash tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the key and the
child's name, and the highest score is selected (CRUSH straw buckets; Weil et al., 2006). A child's
score is independent of its siblings, so changing a weight only moves rows into or out of the
subtrees that contain it. In particular, adding a shard in a new region only moves rows to that shard.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from beaconlake.functions.expressions import let
from beaconlake.llm.frames import (
    partition_by_range,
    uniform_hash,
    find_unused_column_name,
)
from beaconlake.operators.skew import HotKeys
from beaconlake.sizing import get_shuffle_partitions

_STRIPES_PER_TASK = 16
_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, child: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Rack and region weights are the sums of their children's weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions sequentially."""
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(
            number,
            f"region-{rack // racks_per_region}",
            f"rack-{rack % racks_per_region}",
        )
        for number, rack in enumerate(racks)
    ]


def add_region(
    shards: Sequence[Shard], region: str, num_shards: int = 1, shards_per_rack: int = 5
) -> list[Shard]:
    """Extend a tree with a ``region`` of ``num_shards`` shards. Rows move only to the new shards.

    New shards are numbered after the existing ones. Raises ``ValueError`` if the region exists.
    """
    if any(shard.region == region for shard in shards):
        raise ValueError(f"the tree already has a region {region!r}")
    offset = max((shard.number for shard in shards), default=-1) + 1
    new_shards = build_uniform_tree(
        num_shards, shards_per_rack, racks_per_region=num_shards
    )
    return [
        *shards,
        *(
            replace(new, number=offset + new.number, region=region)
            for new in new_shards
        ),
    ]


def shard_for_key(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is a valid key.

    Shards with weight 0 receive no rows.
    """
    leaves = [shard for shard in shards if shard.weight > 0]
    if not leaves or len({shard.number for shard in shards}) < len(shards):
        raise ValueError(
            "shards need distinct numbers, and at least one a positive weight"
        )

    def select_leaf(seed: Column) -> Column:
        def score_child(candidate: Column) -> Column:
            score = log(uniform_hash(seed, candidate["name"])) / candidate.weight
            return struct(score.alias("straw"), candidate.child.alias("child"))

        node = lit(0)
        for level in _build_tree_levels(leaves):
            candidates = get(from_json(lit(json.dumps(level)), _LEVEL_SCHEMA), node)
            node = array_max(transform(candidates, score_child)).child
        return node

    return let(xxhash64(key.cast("string")), select_leaf)


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    id_column: str = "doc_id",
    key: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    ``key`` is the shard key and defaults to the id; rows with equal keys share a shard. Slots are
    ordered by a hash of the id, giving a deterministic pseudo-random order. They are computed per
    range (stripe), so no single task processes a whole shard, key or hot id. Rows with the same id,
    including null, get consecutive slots. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    stripe_column = find_unused_column_name(df, "stripe")
    offset_column = find_unused_column_name(df, "before")
    id_hash = xxhash64(lit("slot"), id_column)
    sharded = df.withColumn(
        "shard", shard_for_key(col(id_column) if key is None else key, shards)
    )
    # Stripes are hash ranges, so their boundaries do not affect slot assignment.
    if HotKeys.find(df.select(id_hash.alias("draw")), ["draw"]):
        striped = partition_by_range(
            sharded, ["shard", id_hash, id_column], stripe_column
        )
    else:
        num_stripes = math.ceil(
            _STRIPES_PER_TASK * get_shuffle_partitions(df.sparkSession) / len(shards)
        )
        striped = sharded.withColumn(
            stripe_column, shiftright(id_hash, 64 - num_stripes.bit_length())
        )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(stripe_column)
    ) - col("count")
    counts = striped.groupBy("shard", stripe_column).count()
    offsets = counts.select("shard", stripe_column, offset.alias(offset_column))
    row_number = F.row_number().over(
        Window.partitionBy("shard", stripe_column).orderBy(id_hash, id_column)
    )
    with_slots = striped.join(offsets, ["shard", stripe_column]).withColumn(
        "slot", col(offset_column) + row_number - 1
    )
    return with_slots.drop(stripe_column, offset_column)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new folder as ``shard=*/part=*``, sorted by slot."""
    part_column = find_unused_column_name(sharded, "part")
    with_parts = sharded.withColumn(part_column, floor(col("slot") / rows_per_file))
    ordered = with_parts.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    ordered.write.partitionBy("shard", part_column).parquet(path)


def _build_tree_levels(leaves: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes of each tree level, grouped by parent. Internal nodes are identified by
    their index within the level, and leaves by their shard number.
    """
    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights = Counter()
        for leaf in leaves:
            weights[leaf.path[:depth]] += leaf.weight
        node_ids = {
            path: path[2] if depth == 3 else index for index, path in enumerate(weights)
        }
        level = [[] for _ in parent_ids]
        for path, weight in weights.items():
            node = {"name": json.dumps(path), "weight": weight, "child": node_ids[path]}
            level[parent_ids[path[:-1]]].append(node)
        levels.append(level)
        parent_ids = node_ids
    return levels
