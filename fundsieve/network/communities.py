"""Community detection for transfer networks that hubs connect into one giant component.

Label propagation (Raghavan, Albert and Kumara, 2007) runs at two levels: customers are grouped
into small cores, then cores into communities. An edge's strength is its share of the transfers of
its more active endpoint, so a hub's edges have almost no weight. Weak edges are not pruned: they
add up within a large group, and the minimum threshold applies only to their sum.

Labels would advance along a chain by only one hop per iteration, so chains of strongest edges are
first contracted by pointer jumping, in a number of iterations logarithmic in their length.

In a large network, only nodes adjacent to a label change are recomputed, and only relabelled nodes
are checkpointed. If the materialized edges are small enough to broadcast, so are the labels, and
all nodes are recomputed without a shuffle. Both strategies produce the same labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    when,
    xxhash64,
)

from fundsieve.network.links import aggregate_flows, label_endpoints, transfer_links
from fundsieve.network.rings import describe_groups
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import (
    cached_facts,
    cached_lookup,
    hot_keys,
    lookup_join,
    salted_join,
    observe_hot_keys,
)
from fundsieve.plans.scratch import checkpoint, materialize_and_count, materialize
from fundsieve.plans.sizes import is_broadcastable, estimate_partitions_for_rows

# Edge strengths are fixed-point integers scaled by this factor, so their sums are exact.
_MAX_EDGE_WEIGHT = 2**30

# Maps labels to votes: the ``label`` and ``strength`` of each edge of a recomputed ``node``, plus
# every node's own label with its self-vote weight (``loyalty``) and last two labels (``now`` and
# ``previous``). If the votes include each node's ``start`` label, aggregating them returns only
# the nodes that have changed from it.
_VoteFn = Callable[[DataFrame], DataFrame]

# Propagates labels to convergence under a minimum total edge strength, and returns all nodes.
_PropagateFn = Callable[[DataFrame, float], DataFrame]


def ring_communities(
    transfers: DataFrame,
    alerts: DataFrame,
    member_pull: float = 0.1,
    merge_pull: float = 0.04,
) -> DataFrame:
    """Return the community and its review metrics for every customer with a transfer.

    ``cohesion`` is the fraction of a community's transfers that are internal. A small, cohesive
    community with ``escalated_members`` is a candidate ring.

    A customer whose total edge strength to its core is below ``member_pull``, such as a hub,
    remains a singleton. Likewise, a core is merged only if its total edge strength to a community
    reaches ``merge_pull``. Propagation runs to convergence, and the result is deterministic.
    """
    money_flows = materialize(aggregate_flows(transfer_links(transfers, above=0)))
    cores = _detect_communities(money_flows, 0, member_pull)
    core_flows = (
        label_endpoints(money_flows, cores)
        .groupBy(col("src").alias("sender"), col("dst").alias("receiver"))
        .agg(F.sum("transfers").alias("transfers"))
    )
    communities = _detect_communities(materialize(core_flows), merge_pull).toDF(
        "core", "component"
    )
    members = lookup_join(cores.toDF("customer_id", "core"), communities, "core").drop(
        "core"
    )

    internal = col("inner_transfers")
    external = col("outer_transfers")
    return describe_groups(materialize(members), money_flows, alerts).select(
        "customer_id",
        col("group_id").alias("community_id"),
        col("group_size").alias("community_size"),
        internal,
        "inner_amount",
        external,
        (internal / (internal + external)).alias("cohesion"),
        "escalated_members",
    )


def _detect_communities(money_flows: DataFrame, *thresholds: float) -> DataFrame:
    """Return each sending or receiving ``node`` with its final community ``label``.

    Propagation runs to convergence for each of the edge strength ``thresholds`` in order.
    """
    edges, edge_count = materialize_and_count(
        materialize, _build_weighted_edges(money_flows)
    )
    labels = _contract_strongest_edges(edges, thresholds[0])
    strategy = _full_poll if is_broadcastable(edges) else _frontier_propagator
    with strategy(edges, edge_count, labels) as propagate:
        for threshold in thresholds:
            labels = propagate(labels, threshold)
    return materialize(labels.select("node", "label"))


def _contract_strongest_edges(ties: DataFrame, min_pull: float) -> DataFrame:
    """Label each node with the final edge in its chain of strongest edges.

    A chain ends at two nodes that are each other's strongest neighbour. Pointer jumping doubles the
    distance covered per iteration. A node's ``loyalty`` is just below its maximum edge strength.
    """
    edge_label = xxhash64(least("node", "peer"), greatest("node", "peer"))
    chains = (
        ties.withColumns({"label": edge_label, "ahead": xxhash64("peer")})
        .groupBy("node")
        .agg(
            *(_select_label(name, "strength", min_pull) for name in ("label", "ahead")),
            greatest(F.max("strength") - 1, lit(1)).alias("loyalty"),
            lit(True).alias("jumped"),
        )
    )
    while True:
        observed_df, get_hot_keys = observe_hot_keys(chains, "ahead")
        chains, changed_count = materialize_and_count(
            checkpoint, observed_df, where=col("jumped")
        )
        if not changed_count:
            return chains.select("node", "label", "loyalty")
        successors = chains.selectExpr(
            "xxhash64(node) AS ahead", "struct(label, ahead) AS onward"
        )
        chains = salted_join(
            chains, successors.hint("shuffle_hash"), ["ahead"], get_hot_keys(), "inner"
        )
        chains = chains.selectExpr(
            "node", "onward.*", "loyalty", "label <> onward.label AS jumped"
        )


def _propagate_labels(poll: _VoteFn, labels: DataFrame, min_pull: float) -> DataFrame:
    """Run synchronous label propagation, adopting labels that outweigh a node's ``loyalty``.

    With symmetric edges and deterministic tie-breaking, this always reaches a fixed point or
    oscillates between two labellings (Poljak and Sura, 1983). An oscillating node takes the smaller
    of its two labels, as do the nodes it swaps labels with.
    """
    labels = labels.withColumn("previous", col("label"))
    change_counts = [
        count_if(col("label") != col(name)) for name in ("previous", "before")
    ]
    while True:
        observation = Observation()
        labels = checkpoint(
            _voted(poll(labels), min_pull).observe(observation, *change_counts)
        )
        if not all(observation.get.values()):
            return labels.select(
                "node", least("label", "previous").alias("label"), "loyalty"
            )


@contextmanager
def _frontier_propagator(
    ties: DataFrame, rows: int, nodes: DataFrame
) -> Iterator[_PropagateFn]:
    """Yield a propagator for graphs of any size that caches the edges and shuffles labels to them.

    A node whose input labels match those of two iterations ago would repeat that result. After the
    first iteration, votes are therefore counted only on the frontier: nodes whose label differs
    from two iterations ago, and their neighbours. Most nodes keep their initial label, so those
    labels are cached too, and each iteration outputs only relabelled nodes. The rest look up their
    own label through a self-loop with null strength.
    """
    state_exprs = [
        f"nvl2(strength, NULL, label) AS {name}"
        for name in ("now", "previous", "start")
    ]
    vote_exprs = ("strength", "nvl2(strength, NULL, loyalty) AS loyalty", *state_exprs)

    def build_votes(join_labels: Callable, labels: DataFrame) -> DataFrame:
        if "before" not in labels.columns:
            messages = join_edges(labels.selectExpr("node AS peer", "label", "loyalty"))
            return messages.selectExpr("node", "label", *vote_exprs)
        changed_nodes = labels.filter("label <> before").selectExpr("node AS peer")
        frontier = join_edges(changed_nodes).selectExpr("node AS peer").distinct()
        votes = (
            join_labels(
                join_edges(frontier), labels.selectExpr("node", "label AS moved_to")
            )
            .filter("strength IS NOT NULL OR moved_to IS NULL")
            .selectExpr(
                "peer AS node", "coalesce(moved_to, label) AS label", *vote_exprs
            )
        )
        return stack(votes, labels.withColumn("now", col("label")).drop("before"))

    def propagate(labels: DataFrame, min_pull: float) -> DataFrame:
        initial_labels = materialize(labels)
        with cached_lookup(initial_labels, "node", hubs, rows) as join_labels:
            updates = _propagate_labels(
                partial(build_votes, join_labels), initial_labels, min_pull
            )
        return stack(
            initial_labels.join(updates.hint("shuffle_hash"), "node", "left_anti"),
            updates,
        )

    hubs = hot_keys(ties, "node")
    self_loops = nodes.selectExpr("node", "node AS peer")
    with cached_facts(stack(ties, self_loops), "peer", hubs, rows) as join_edges:
        yield propagate


@contextmanager
def _full_poll(ties: DataFrame, rows: int, start: DataFrame) -> Iterator[_PropagateFn]:
    """Yield a propagator that broadcasts the labels and recomputes every node in each iteration.

    There are no more labels than edges in ``ties``, so they are safe to broadcast. ``loyalty`` is
    modelled as a self-loop, so all of a node's votes are produced in one partition.
    """
    self_loops = start.selectExpr("node", "node AS peer", "loyalty")
    num_partitions = estimate_partitions_for_rows(ties.sparkSession, rows)
    edges_by_node = (
        stack(ties, self_loops).repartition(num_partitions, "node").persist()
    )
    state_exprs = (
        "nvl2(loyalty, label, NULL) AS now",
        "nvl2(loyalty, previous, NULL) AS previous",
    )

    def build_votes(labels: DataFrame) -> DataFrame:
        peer_labels = broadcast(labels.selectExpr("node AS peer", "label", "previous"))
        return edges_by_node.join(peer_labels, "peer").selectExpr(
            "node", "label", "strength", "loyalty", *state_exprs
        )

    try:
        yield partial(_propagate_labels, build_votes)
    finally:
        edges_by_node.unpersist()


def _voted(ballots: DataFrame, min_pull: float) -> DataFrame:
    """Aggregate votes into each node's next ``label``, keeping its previous two labels.

    A node without votes reuses the older of the two.
    """
    start_cols = ["start"] if "start" in ballots.columns else []
    state_aggs = [
        expr(f"max({name}) AS {name}")
        for name in ("loyalty", "now", "previous", *start_cols)
    ]
    weight = "coalesce(strength, 0) + coalesce(loyalty, 0)"
    labels = (
        ballots.groupBy("node", "label")
        .agg(F.sum("strength").alias("strength"), *state_aggs)
        .groupBy("node")
        .agg(_select_label("label", weight, min_pull), *state_aggs)
        .selectExpr(
            "node",
            "coalesce(label, previous)",
            "loyalty",
            "now",
            "previous",
            *start_cols,
        )
        .toDF("node", "label", "loyalty", "previous", "before", *start_cols)
    )
    has_changed = "label <> start OR previous <> start OR before <> start"
    return labels.filter(has_changed) if start_cols else labels


def _build_weighted_edges(money_flows: DataFrame) -> DataFrame:
    """Return ``node``-``peer`` edges in both directions, weighted by ``strength``."""
    bidirectional_flows = money_flows.selectExpr(
        "stack(2, sender, receiver, receiver, sender) AS (sender, receiver)",
        "transfers",
    )
    transfer_count = F.sum("transfers").alias("transfers")
    node_totals = checkpoint(bidirectional_flows.groupBy("sender").agg(transfer_count))
    pair_totals = checkpoint(
        bidirectional_flows.groupBy("sender", "receiver").agg(transfer_count)
    )
    share = col("transfers") / greatest("src", "dst")
    endpoints_differ = col("sender") != col("receiver")
    return label_endpoints(pair_totals, node_totals).select(
        col("sender").alias("node"),
        col("receiver").alias("peer"),
        when(endpoints_differ, ceil(share * _MAX_EDGE_WEIGHT))
        .otherwise(0)
        .alias("strength"),
    )


def _select_label(col_name: str, weight: str, min_pull: float) -> Column:
    """Build an aggregate that selects ``col_name`` for the highest-weighted ``label``.

    Falls back to the node's hash if no ``strength`` reaches the ``min_pull`` threshold.
    """
    # Pack the weight and a tie-breaker (the label's low bits) into one integer to avoid a sort.
    best_value = max_by(
        col_name, expr(f"shiftleft({weight}, 31) + (label & 2147483647)")
    )
    meets_threshold = F.max("strength") >= min_pull * _MAX_EDGE_WEIGHT
    return (
        when(meets_threshold, best_value)
        .when(~meets_threshold, xxhash64("node"))
        .alias(col_name)
    )
