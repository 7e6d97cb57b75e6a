"""Propagate trust and distrust scores over the web host link graph using DataFrame joins.

Trust is personalised PageRank from trusted seeds (TrustRank; Gyöngyi et al. 2004), which assumes
good hosts rarely link to bad ones. Distrust is the same random walk from blocked seeds over reversed
edges (Anti-TrustRank; Krishnan and Raj 2006), which penalises hosts that link to bad ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, stack, when

from beaconlake.folders import materialize
from beaconlake.functions.expressions import total
from beaconlake.llm.frames import skew_safe_left_join, materialize_with_cleanup
from beaconlake.operators.skew import HotKeys
from beaconlake.session import cached
from beaconlake.sizing import get_shuffle_partitions

_WALK_KEYS = ["trusted", "host"]


def compute_host_reputation(
    edges_df: DataFrame, seeds_df: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return ``(host, trust, distrust, suspicion)`` for every host within ``steps`` hops of a seed.

    ``edges_df`` has columns ``(source, target, weight)`` and ``seeds_df`` has ``(host, trusted)``.
    Each seed starts with one unit of score. Each host propagates the fraction ``damping`` of its
    incoming score in proportion to the edge weights and retains the rest. Scores are not normalised
    by the number of seeds, so thresholds are independent of graph size.

    Distrust is diluted as more hosts link to the same target. ``suspicion`` is the maximum of two
    variants that compensate for this. One initialises each blocked seed with one unit per inbound
    link. The other weights each target's score by its share of the host's outbound links.

    Duplicate edges are summed and seeds are deduplicated. Rows with nulls, self-loops and edges with
    non-positive weights are ignored. Score propagated from dangling nodes is discarded.
    """
    transitions_df, outflows_df = _build_transitions(edges_df)
    hot_keys = HotKeys.find(transitions_df, _WALK_KEYS)
    initial_df = skew_safe_left_join(
        seeds_df.select(*_WALK_KEYS).dropna().distinct(), outflows_df, _WALK_KEYS
    )
    reset_prob = lit(1 - damping)
    weighted_degree = greatest("outflow", lit(1))
    initial_scores = {
        "score": reset_prob,
        "per_link": reset_prob * weighted_degree,
        "exposure": reset_prob,
    }
    scores_by_step = [
        materialize_with_cleanup(initial_df.withColumns(initial_scores).drop("outflow"))
    ]
    score_aggs = [
        (damping * F.sum(col(score_col) * col(prob_col))).alias(score_col)
        for score_col, prob_col in (
            ("score", "share"),
            ("per_link", "share"),
            ("exposure", "reliance"),
        )
    ]
    join_keys = [*_WALK_KEYS, "salt"]
    # Salt and repartition the transitions once, so each iteration shuffles only the scores.
    salted_df = hot_keys.scatter(transitions_df, "salt").repartition(
        get_shuffle_partitions(transitions_df.sparkSession), *join_keys
    )
    with cached(salted_df):
        while len(scores_by_step) <= steps and not scores_by_step[-1].isEmpty():
            contributions_df = salted_df.join(
                hot_keys.replicate(scores_by_step[-1], "salt"), join_keys
            )
            by_destination = contributions_df.groupBy(
                "trusted", col("next").alias("host")
            )
            scores_by_step.append(materialize(by_destination.agg(*score_aggs)))

    def sum_distrust(score_col: str) -> Column:
        return total(when(~col("trusted"), col(score_col)))

    return (
        reduce(DataFrame.unionByName, scores_by_step)
        .groupBy("host")
        .agg(
            total(when(col("trusted"), col("score"))).alias("trust"),
            sum_distrust("score").alias("distrust"),
            greatest(sum_distrust("per_link"), sum_distrust("exposure")).alias(
                "suspicion"
            ),
        )
    )


def _build_transitions(edges_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return transitions ``(trusted, host, next, share, reliance)`` and ``(trusted, host, outflow)``.

    ``share`` is the transition probability. ``reliance`` is the probability of the reverse
    transition in the opposite walk.
    """
    valid_edges_df = edges_df.filter(
        (col("source") != col("target")) & (col("weight") > 0)
    )
    both_directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    ).alias("trusted", "host", "next")
    walk_edges_df = materialize_with_cleanup(
        valid_edges_df.select(both_directions, "weight")
    )
    outflows_df = materialize_with_cleanup(
        walk_edges_df.groupBy(*_WALK_KEYS).agg(F.sum("weight").alias("outflow"))
    )
    forward_prob = (col("weight") / col("outflow")).alias("share")
    forward_df = materialize_with_cleanup(
        skew_safe_left_join(walk_edges_df, outflows_df, _WALK_KEYS).select(
            *_WALK_KEYS, "next", "weight", forward_prob
        )
    )
    inflows_df = outflows_df.select(~col("trusted"), "host", "outflow").toDF(
        "trusted", "next", "inflow"
    )
    reverse_prob = (col("weight") / col("inflow")).alias("reliance")
    transitions_df = skew_safe_left_join(
        forward_df, inflows_df, ["trusted", "next"]
    ).select(*_WALK_KEYS, "next", "share", reverse_prob)
    return materialize_with_cleanup(transitions_df), outflows_df
