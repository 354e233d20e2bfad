"""PageRank over items, with each edge weighted by the number of baskets its two items share.

Edges are enumerated for small baskets only. A large basket acts as a hub node instead: it sums its members'
contributions, and each member receives the total minus its own. This is exact and costs one row per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from orderloom.operators.cooccurrence import (
    Baskets,
    to_directed_edges,
    partner_counts,
    small_basket_pairs,
)
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import Scratch, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def centrality(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return ``n_partners`` and the PageRank ``score`` for each ``item`` that shares a basket with another."""
    with Scratch(baskets.small.sparkSession) as scratch:
        pairs = scratch.store(small_basket_pairs(baskets.small))
        nodes = scratch.store(_build_nodes(pairs, baskets.large))
        edges = scratch.store(_build_edges(pairs, baskets.large, nodes))
        hub_members = None
        if baskets.large is not None:
            hub_members = scratch.store(
                baskets.large.join(nodes, "item").select("basket", "node", "strength")
            )

        n_nodes = max(nodes.count(), 1)
        scores = checkpoint = nodes.select("node", lit(1 / n_nodes).alias("score"))
        for iteration in range(1, iterations + 1):
            contributions = _rank_contributions(scores, edges, hub_members).groupBy(
                "node"
            )
            scores = contributions.agg(
                ((1 - damping) / n_nodes + damping * F.sum("flow")).alias("score")
            )
            # With hubs the scores are read twice, so without a checkpoint the plan would double every iteration.
            if hub_members is not None or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = scratch.store(scores)
                scratch.release(checkpoint)
                checkpoint = scores
        return materialize(
            nodes.join(scores, "node").select("item", "n_partners", "score")
        )


def _build_nodes(pairs: DataFrame, large_df: DataFrame | None) -> DataFrame:
    """Return each item with its total edge weight and a numeric ID that is cheaper to shuffle than its name."""
    weights = [to_directed_edges(pairs)]
    if large_df is not None:
        weights.append(large_df.select("item", (col("size") - 1).alias("weight")))
    strengths = (
        union_all(weights).groupBy("item").agg(F.sum("weight").alias("strength"))
    )
    return strengths.join(partner_counts(pairs, large_df), "item").withColumn(
        "node", monotonically_increasing_id()
    )


def _build_edges(
    pairs: DataFrame, large_df: DataFrame | None, nodes: DataFrame
) -> DataFrame:
    """Return normalized edges: the ``share`` of its score that each ``node`` contributes to a ``target``.

    A negative self-loop cancels the contribution a node would otherwise receive from itself through hubs.
    """
    edges = to_directed_edges(pairs)
    if large_df is not None:
        self_loops = large_df.groupBy("item").agg(
            col("item").alias("partner"), (-count("*")).alias("weight")
        )
        edges = edges.unionByName(self_loops)
    targets = nodes.select(col("item").alias("partner"), col("node").alias("target"))
    share = col("weight") / col("strength")
    return (
        edges.join(nodes, "item")
        .join(targets, "partner")
        .select("node", "target", share.alias("share"))
    )


def _rank_contributions(
    scores: DataFrame, edges: DataFrame, hub_members: DataFrame | None
) -> DataFrame:
    """Return the contributions to each ``node`` in one iteration, as one ``flow`` per edge and per hub."""
    score = col("score")
    edge_flows = (
        lookup_join(edges, scores, "node")
        .select("target", score * col("share"))
        .toDF("node", "flow")
    )
    if hub_members is None:
        return edge_flows
    hubs = (
        lookup_join(hub_members, scores, "node")
        .groupBy("basket")
        .agg(F.sum(score / col("strength")).alias("flow"))
    )
    return edge_flows.unionByName(
        lookup_join(hub_members, hubs, "basket").select("node", "flow")
    )
