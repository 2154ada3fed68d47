"""Propagate risk through the transfer graph with personalised PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from fundsieve.functions.arithmetic import or_zero
from fundsieve.network.components import assign_vertex_ids
from fundsieve.network.links import (
    escalated_customers,
    aggregate_flows,
    label_endpoints,
    transfer_links,
)
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join, repeated_lookups
from fundsieve.plans.scratch import checkpoint

_TELEPORT_VERTEX = -1
_STEPS_PER_CHECKPOINT = 2


def network_risk_rank(
    transfers: DataFrame,
    alerts: DataFrame,
    customers: DataFrame,
    iterations: int = 20,
    damping_factor: float = 0.85,
) -> DataFrame:
    """Compute each customer's ``network_risk`` with personalised PageRank; the ranks sum to 1.

    Ranks are initialised to each customer's share of all escalations. In each iteration, customers
    pass ``damping_factor`` of their rank to their receivers, weighted by the amounts sent. The rest,
    and all the rank of dangling vertices, is redistributed in proportion to the initial ranks.

    This teleport mass is held in an extra vertex, so every iteration is the same join and sum and
    needs no global aggregation.
    """
    if iterations < 1:
        raise ValueError(f"ranking takes at least one step, not {iterations}")
    vertices = assign_vertex_ids(
        customers.join(escalated_customers(alerts), "customer_id", "left").select(
            "customer_id", or_zero("escalations").alias("escalations")
        )
    )
    vertex_count, escalations = vertices.agg(count("*"), F.sum("escalations")).first()
    initial_rank = (
        col("escalations") / escalations
        if escalations
        else lit(1 / max(vertex_count, 1))
    )

    money_flows = checkpoint(
        aggregate_flows(transfer_links(transfers, above=0)).drop("transfers")
    )
    edges = label_endpoints(money_flows, vertices.select("customer_id", "vertex"))
    edges = checkpoint(edges.select("src", "dst", "amount"))
    transitions = checkpoint(_build_transitions(vertices, edges, damping_factor))
    seed_ranks = vertices.select(col("vertex").alias("src"), initial_rank.alias("rank"))
    ranks = checkpoint(
        _sum_contributions(
            lookup_join(transitions, seed_ranks.filter("rank > 0"), "src", "inner")
        )
    )

    # Teleport mass is redistributed by initial rank, so its transitions equal the first iteration's ranks.
    teleport_transitions = ranks.selectExpr(
        f"{_TELEPORT_VERTEX}L AS src", "src AS dst", "rank AS share"
    )
    with repeated_lookups(
        stack(transitions, teleport_transitions), "src"
    ) as join_transitions:
        for iteration in range(2, iterations + 1):
            ranks = _sum_contributions(join_transitions(ranks))
            if (iterations - iteration) % _STEPS_PER_CHECKPOINT == 0:
                ranks = checkpoint(ranks)

    teleport_mass = (
        ranks.filter(col("src") == _TELEPORT_VERTEX)
        .agg(or_zero(F.sum("rank")))
        .scalar()
    )
    return vertices.join(ranks, col("vertex") == col("src"), "left").select(
        "customer_id",
        "escalations",
        (or_zero("rank") + teleport_mass * initial_rank).alias("network_risk"),
    )


def _build_transitions(
    vertices: DataFrame, edges: DataFrame, damping_factor: float
) -> DataFrame:
    """Compute each customer's transition probability (``share``) to each receiver and the teleport vertex."""
    sent_totals = edges.groupBy("src").agg(F.sum("amount").cast("double").alias("sent"))
    to_receivers = lookup_join(edges, sent_totals, "src", "inner").select(
        "src", "dst", (col("amount") / col("sent") * damping_factor).alias("share")
    )
    to_teleport = vertices.join(
        sent_totals, col("vertex") == col("src"), "left"
    ).select(
        col("vertex").alias("src"),
        lit(_TELEPORT_VERTEX).alias("dst"),
        when(isnull("sent"), 1.0).otherwise(1 - damping_factor).alias("share"),
    )
    return stack(to_receivers, to_teleport)


def _sum_contributions(ranked_transitions: DataFrame) -> DataFrame:
    return ranked_transitions.groupBy(col("dst").alias("src")).agg(
        expr("sum(rank * share) AS rank")
    )
