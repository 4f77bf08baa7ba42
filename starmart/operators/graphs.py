"""Iterative graph algorithms built on joins and aggregates. Each runs to convergence, with no iteration limit."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.skew import can_broadcast, skew_join
from starmart.scratch import checkpoint, materialize

# Number of contraction levels that merge nodes by id before switching to hash order.
LEVELS_BY_ID = 3
# Number of iterations that run as one query between checkpoints.
PATH_STEPS_PER_CHECKPOINT = 4
RANK_STEPS_PER_CHECKPOINT = 12
# Number of salt buckets for each stop's edges when the edge table is too large to broadcast.
NUM_SALT_BUCKETS = 16


def _save_with_metrics(
    save_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    observation = Observation()
    saved_df = save_fn(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        )
    )
    return saved_df, observation.get


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in the two-column, undirected ``edges``.

    The component id is an arbitrary but deterministic member node. Each contraction level merges every node into the
    smallest member of its neighbourhood, and fully contracted components drop out. Ordering by id first resolves the
    typical small clusters quickly. Ordering by hash then shrinks any graph, including long chains, by a constant factor
    per level (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    level_mappings = []
    active_edges, edge_count = _deduplicate_edges(edges)
    while edge_count:
        symmetric_edges = active_edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        min_priority = F.min(
            F.least(
                _node_priority("node", len(level_mappings)),
                _node_priority("neighbour", len(level_mappings)),
            )
        )
        labels = checkpoint(
            symmetric_edges.groupBy("node").agg(min_priority["id"].alias("component"))
        )
        level_mappings.append(labels)
        relabelled = skew_join(active_edges, labels.toDF("low", "one_end"), "low")
        relabelled = skew_join(
            relabelled, labels.toDF("high", "other_end"), "high", keys_from=active_edges
        )
        active_edges, edge_count = _deduplicate_edges(
            relabelled.select("one_end", "other_end")
        )

    components = (
        level_mappings.pop()
        if level_mappings
        else active_edges.toDF("node", "component")
    )
    for mapping in reversed(level_mappings):
        joined = skew_join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components)


def _node_priority(node: str, level: int) -> Column:
    rank = F.lit(0) if level < LEVELS_BY_ID else F.xxhash64(F.lit(level), node)
    return F.struct(rank.alias("rank"), F.col(node).alias("id"))


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    unique_edges, metrics = _save_with_metrics(
        materialize,
        canonical_edges.filter("low != high").distinct(),
        links=F.count("*"),
    )
    return unique_edges, metrics["links"]


def build_shared_key_edges(node_keys: DataFrame) -> DataFrame:
    """Build edges that connect all nodes sharing a key, from the columns ``node`` and ``key``.

    Each node is linked to the key's smallest node, so a key with n nodes produces n edges instead of n squared.
    ``node_keys`` is read twice.
    """
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
    )
    return skew_join(node_keys, hubs.drop("last"), "key").select("node", "hub")


def find_shortest_paths(
    start: DataFrame,
    links: DataFrame,
    join_condition: Column,
    cost_updates: Mapping[str, Column],
) -> DataFrame:
    """Return the minimum of each cost over all paths, for every ``origin`` and reachable ``destination``.

    ``start`` contains the costs of the direct paths. A path is extended to the ``next_stop`` of each row in ``links``
    that satisfies ``join_condition``. ``cost_updates`` gives each cost's new value, which must be non-decreasing in its
    previous value. Only paths that improved in the last iteration are extended (Bellman-Ford).

    Most paths pass through a few hubs, which skews the join. If ``links`` cannot be broadcast it is salted, and each
    path being extended is replicated to every salt bucket.
    """
    cost_columns = list(cost_updates)
    current_path = F.struct("destination", *cost_columns, F.lit(False).alias("is_new"))
    extended_path = F.struct(
        F.col("next_stop").alias("destination"),
        *[expr.alias(name) for name, expr in cost_updates.items()],
        F.lit(True).alias("is_new"),
    )
    min_costs = [F.min(name).alias(name) for name in cost_columns]
    previous_costs = [
        F.min(F.when(~F.col("is_new"), F.col(name))).alias(name)
        for name in cost_columns
    ]
    has_improved = (F.struct(*min_costs) != F.struct(*previous_costs)).alias("improved")

    num_salts = 1 if can_broadcast(links) else NUM_SALT_BUCKETS
    salted_links = links.withColumn(
        "_link_salt", F.pmod(F.hash(*links.columns), F.lit(num_salts))
    )
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.col("improved"), num_salts - 1).otherwise(0))
    )
    can_extend = (
        F.col("improved")
        & join_condition
        & (F.col("_path_salt") == F.col("_link_salt"))
    )

    paths = start.withColumn("improved", F.lit(True))
    while True:
        for _ in range(PATH_STEPS_PER_CHECKPOINT):
            paths = (
                paths.withColumn("_path_salt", exploded_salts)
                .join(salted_links, can_extend, "left")
                .select("origin", F.inline(F.array(current_path, extended_path)))
                .filter("destination != origin")
                .groupBy("origin", "destination")
                .agg(*min_costs, has_improved)
            )
        paths, metrics = _save_with_metrics(
            checkpoint, paths, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            return paths.drop("improved")


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` and its ``score``, given ``edges`` with ``source``, ``target`` and a positive ``weight``.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. This only scales the solution,
    so the iteration ignores it and normalizes the scores at the end. Iteration stops when every score's relative change
    is below ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges, out_weights, "source").select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    # Give each node a self-loop with a null share. It adds the base score and carries the node's earlier scores forward.
    links = materialize(
        transitions.unionByName(
            nodes.withColumn("target", F.col("node")), allowMissingColumns=True
        )
    )
    score = F.col("score")
    is_self_loop = F.col("share").isNull()
    target_node = F.col("target").alias("node")
    agg_exprs = [
        F.sum(F.coalesce(score * F.col("share"), F.lit(1 - damping))).alias("score"),
        F.max(F.when(is_self_loop, score)).alias("previous"),
        F.max(F.when(is_self_loop, F.col("checkpointed"))).alias("checkpointed"),
    ]
    max_relative_change = F.max(F.abs(F.col("previous") / score - 1))
    # The slowest-decaying error terms, those within closed groups of nodes, shrink by exactly the damping factor per
    # iteration and can be subtracted (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    decay = damping**RANK_STEPS_PER_CHECKPOINT
    extrapolated_score = F.greatest(
        (score - decay * F.col("checkpointed")) / (1 - decay), F.lit(1 - damping)
    )

    scores = nodes.withColumn("score", F.lit(1.0))
    for should_extrapolate in cycle([False, decay < 0.5]):
        scores = scores.withColumn("checkpointed", score)
        for _ in range(RANK_STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(links, "node", "left").groupBy(target_node).agg(*agg_exprs)
            )
        scores, metrics = _save_with_metrics(
            checkpoint, scores, change=max_relative_change, total=F.sum(score)
        )
        if (metrics["change"] or 0) < tolerance:
            return scores.select(
                "node", (score / F.lit(metrics["total"])).alias("score")
            )
        if should_extrapolate:
            scores = scores.withColumn("score", extrapolated_score)
