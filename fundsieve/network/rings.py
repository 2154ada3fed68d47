"""Detect groups of customers connected by large transfers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, when

from fundsieve.functions.arithmetic import or_zero
from fundsieve.network.components import (
    connected_components,
    assign_vertex_ids,
    strong_components,
)
from fundsieve.network.links import (
    escalated_customers,
    aggregate_flows,
    label_endpoints,
    transfer_links,
)
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import checkpoint
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL


def fraud_rings(
    transfers: DataFrame,
    alerts: DataFrame,
    min_size: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the members of each ring: customers connected by large transfers in either direction."""
    large_flows = checkpoint(
        aggregate_flows(transfer_links(transfers, policy.large_amount))
    )
    members = _assign_components(large_flows, connected_components)
    return (
        describe_groups(members, large_flows, alerts)
        .filter(col("group_size") >= min_size)
        .select(
            "customer_id",
            col("group_id").alias("ring_id"),
            col("group_size").alias("ring_size"),
            col("inner_amount").alias("ring_amount"),
            "escalated_members",
        )
    )


def circular_flow_groups(
    transfers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return customers on cycles of large transfers, grouped by strongly connected component."""
    large_flows = checkpoint(
        aggregate_flows(transfer_links(transfers, policy.large_amount))
    )
    members = _assign_components(large_flows, strong_components)
    return (
        describe_groups(members, large_flows)
        .filter(col("group_size") >= 2)
        .select(
            "customer_id", "group_id", "group_size", "inner_transfers", "inner_amount"
        )
    )


def describe_groups(
    members: DataFrame, money_flows: DataFrame, alerts: DataFrame | None = None
) -> DataFrame:
    """Add group-level statistics to each member of a ``component``.

    These are ``group_id`` (the lowest customer id), ``group_size``, ``inner_transfers``,
    ``inner_amount``, ``outer_transfers`` (to or from other groups) and, if ``alerts`` is given,
    ``escalated_members``. Groups can be skewed: one may contain most of the customers.
    """
    labelled_flows = label_endpoints(money_flows, members)
    is_inner = col("src") == col("dst")
    component_flows = labelled_flows.select(
        explode(array_distinct(array("src", "dst"))).alias("component"),
        when(is_inner, col("transfers")).alias("inner_transfers"),
        when(is_inner, col("amount")).alias("inner_amount"),
        when(~is_inner, col("transfers")).alias("outer_transfers"),
    )
    aggregates = [
        F.min("customer_id").alias("group_id"),
        count("customer_id").alias("group_size"),
        or_zero(F.sum("inner_transfers")).alias("inner_transfers"),
        or_zero(F.sum("inner_amount")).cast(MONEY_TOTAL).alias("inner_amount"),
        or_zero(F.sum("outer_transfers")).alias("outer_transfers"),
    ]
    enriched_members = members
    if alerts is not None:
        enriched_members = members.join(
            escalated_customers(alerts), "customer_id", "left"
        )
        aggregates.append(count("escalations").alias("escalated_members"))
    groups = (
        stack(enriched_members, component_flows).groupBy("component").agg(*aggregates)
    )
    return lookup_join(members, groups, "component", "inner").drop("component")


def _assign_components(
    money_flows: DataFrame, find_components: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``customer_id`` to its ``component`` in the flow graph."""
    endpoints = money_flows.select(
        explode(array("sender", "receiver")).alias("customer_id")
    )
    vertices = assign_vertex_ids(endpoints.distinct())
    edges = checkpoint(label_endpoints(money_flows, vertices).select("src", "dst"))
    return checkpoint(vertices.join(find_components(edges), "vertex").drop("vertex"))
