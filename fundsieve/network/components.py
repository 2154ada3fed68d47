"""Connected and strongly connected components of a graph with numeric ``src`` and ``dst`` ids.

Both use min-label propagation, which gives each vertex the smallest id among the vertices that
reach it. Vertices also adopt their label's label (pointer jumping), and ids are in pseudo-random
order, so the number of iterations is logarithmic rather than linear in the length of a chain.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from fundsieve.network.links import label_endpoints
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import (
    lookup_join,
    repeated_lookups,
    salted_join,
    observe_hot_keys,
)
from fundsieve.plans.scratch import checkpoint, materialize_and_count
from fundsieve.plans.sizes import compact_partitions


def assign_vertex_ids(customers: DataFrame) -> DataFrame:
    """Add unique ``vertex`` ids in pseudo-random order and checkpoint. Expects one row per customer."""
    hash_sorted = customers.sortWithinPartitions(xxhash64("customer_id"), "customer_id")
    return checkpoint(hash_sorted.withColumn("vertex", monotonically_increasing_id()))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its connected ``component``, ignoring edge direction."""
    labels = _propagate_min_labels(stack(edges, _reverse_edges(edges)), symmetric=True)
    return labels.withColumnRenamed("label", "component")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its strongly connected ``component``.

    Singleton components may be omitted.

    Each pass labels the vertices with their minimum ancestor and minimum descendant. If these are
    the same vertex, it identifies the component. An edge whose endpoints have different labels is
    not on any cycle, so dropping it splits the remainder into smaller subgraphs for the next pass.
    """
    component_dfs = [edges.selectExpr("src AS vertex", "src AS component").limit(0)]
    while True:
        edges, edge_count = materialize_and_count(
            checkpoint, _trim_dangling_edges(edges)
        )
        if not edge_count:
            return stack(*component_dfs)
        ancestors, descendants = run_together(
            edges.sparkSession,
            partial(_propagate_min_labels, edges),
            partial(_propagate_min_labels, _reverse_edges(edges)),
        )
        labels = checkpoint(
            ancestors.toDF("vertex", "ancestor").join(
                descendants.toDF("vertex", "heir"), "vertex"
            )
        )
        component_dfs.append(
            labels.filter("ancestor = heir").selectExpr(
                "vertex", "ancestor AS component"
            )
        )
        unassigned = labels.filter("ancestor <> heir").select(
            "vertex", struct("ancestor", "heir")
        )
        labelled_edges = label_endpoints(
            edges.selectExpr("src AS sender", "dst AS receiver"), unassigned
        )
        edges = checkpoint(
            labelled_edges.filter("src = dst").selectExpr(
                "sender AS src", "receiver AS dst"
            )
        )


def _propagate_min_labels(edges: DataFrame, symmetric: bool = False) -> DataFrame:
    """Return each ``vertex`` with the minimum ``label`` among itself and all vertices that reach it.

    ``edges`` should be materialized. They are partitioned once, and only labels that changed in the
    previous iteration are propagated along them.
    """
    edge_count = edges.count()
    min_label = F.min("label").alias("label")
    initial_candidates = edges.selectExpr(
        "stack(2, src, src, dst, least(src, dst)) AS (vertex, label)"
    )
    initial_labels = initial_candidates.groupBy("vertex").agg(
        min_label, col("vertex").alias("previous")
    )
    labels, changed_count, hot_labels = _checkpoint_labels(
        compact_partitions(initial_labels, edge_count)
    )
    with repeated_lookups(edges, "src") as join_edges:
        while changed_count:
            updates = labels.filter("label < previous")
            messages = join_edges(updates.selectExpr("vertex AS src", "label"))
            candidates = [
                labels.selectExpr("vertex", "label", "label AS previous"),
                messages.selectExpr("dst AS vertex", "label"),
                shortcut_labels(labels, hot_labels),
            ]
            if symmetric:
                # The previous label is in the same component and updates all vertices pointing to it.
                candidates.append(updates.selectExpr("previous AS vertex", "label"))
            previous = F.max("previous").alias("previous")
            next_labels = stack(*candidates).groupBy("vertex").agg(min_label, previous)
            labels, changed_count, hot_labels = _checkpoint_labels(
                compact_partitions(next_labels, edge_count)
            )
    return labels.select("vertex", "label")


def shortcut_labels(labels: DataFrame, hot_labels: list[int]) -> DataFrame:
    """Return each ``vertex`` with its label's ``label``, where that is smaller (pointer jumping).

    As a giant component converges, all its vertices share one join key, so ``hot_labels`` are salted.
    """
    non_roots = labels.filter("label < vertex")
    parents = non_roots.selectExpr("vertex AS asked", "label").hint("shuffle_hash")
    children = non_roots.selectExpr("label AS asked", "vertex")
    return salted_join(children, parents, ["asked"], hot_labels, "inner").drop("asked")


def _checkpoint_labels(labels: DataFrame) -> tuple[DataFrame, int, list[int]]:
    """Return the checkpointed labels, the number that changed, and the labels that are hot keys."""
    observed_df, get_hot_keys = observe_hot_keys(labels, "label")
    return (
        *materialize_and_count(checkpoint, observed_df, where=expr("label < previous")),
        get_hot_keys(),
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has an incoming edge and whose destination has an outgoing edge."""
    receivers = edges.selectExpr("dst AS src").distinct()
    senders = edges.selectExpr("src AS dst").distinct()
    edges_with_predecessor = lookup_join(edges, receivers, "src", "left_semi")
    return lookup_join(
        edges_with_predecessor, senders, "dst", "left_semi", keys_like=edges
    )
