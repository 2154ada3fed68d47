"""Trace funds forward in time from escalated customers.

A *route* is a temporal edge from ``customer_id`` to ``receiver``. Funds can follow it if they reach
the sender on or before its ``leaves`` date, and they reach the receiver on its ``arrives`` date.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    posexplode,
    struct,
    when,
)

from fundsieve.network.links import escalated_customers, transfer_links
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join, repeated_lookups
from fundsieve.plans.scratch import checkpoint, materialize_and_count
from fundsieve.policy import DEFAULT_POLICY, Policy

# A hop processes only the frontier, but a checkpoint rewrites all customers reached so far.
_HOPS_PER_CHECKPOINT = 5

# Shortcuts require joins over all customers, which pay off only for chains longer than this.
_HOPS_BEFORE_SHORTCUTS = 30


def layering_trace(
    transfers: DataFrame, alerts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the earliest date funds from an escalated customer could have reached each account.

    A source is reached on the date of its first escalated alert. A large transfer reaches its
    receiver if its sender was reached by the transfer date. Customers whose date improved form the
    next frontier, until convergence. Path-doubling shortcuts reduce the iterations on long chains.
    """
    links = transfer_links(transfers, policy.large_amount).filter(
        isnotnull("transfer_date")
    )
    routes = links.selectExpr(
        "sender AS customer_id",
        "receiver",
        "transfer_date AS leaves",
        "transfer_date AS arrives",
    )
    # An undated self-loop on each receiver preserves one hop's results through later hops.
    self_loops = routes.selectExpr("receiver AS customer_id", "receiver")
    sources = escalated_customers(alerts.filter(isnotnull("alert_date"))).selectExpr(
        "customer_id",
        "first_escalated AS reached_on",
        "true AS is_source",
        "true AS improved",
    )
    reached, improved_count = materialize_and_count(checkpoint, sources)
    shortcuts, hops = _generate_shortcuts(routes), 0
    with repeated_lookups(
        stack(routes, self_loops).distinct(), "customer_id"
    ) as join_routes:
        while improved_count:
            frontier = reached.filter("improved").select("customer_id", "reached_on")
            for _ in range(_HOPS_PER_CHECKPOINT):
                frontier = _earliest_arrivals(join_routes(frontier))
            hops += _HOPS_PER_CHECKPOINT
            if hops > _HOPS_BEFORE_SHORTCUTS:
                frontier = stack(
                    frontier,
                    _earliest_arrivals(next(shortcuts).join(reached, "customer_id")),
                )
            earliest = _earliest(reached, frontier)
            reached, improved_count = materialize_and_count(
                checkpoint, earliest, col("improved")
            )
    return reached.drop("improved")


def _generate_shortcuts(routes: DataFrame) -> Iterator[DataFrame]:
    """Yield up to two shortcuts per customer, spanning 1, 2, 4, ... transfers, then restart at 1."""
    one_hop, one_hop_count = materialize_and_count(
        checkpoint, _select_likely_routes(routes)
    )
    while True:
        shortcuts = one_hop
        count = one_hop_count
        previous_count = None
        # Doubling reduces the count unless every remaining shortcut leads into a same-day cycle.
        while count != previous_count:
            yield shortcuts
            previous_count = count
            shortcuts, count = materialize_and_count(
                checkpoint, _double_shortcuts(shortcuts)
            )


def _select_likely_routes(routes: DataFrame) -> DataFrame:
    """Select the transfer most likely to extend a chain, per customer and strategy (``way``).

    Transfers to accounts that never forward the funds are excluded. One strategy picks the latest
    transfer, which is eligible longest; the other picks the earliest that incoming funds could use.
    """
    endpoints = routes.selectExpr(
        "stack(2, customer_id, leaves, NULL, receiver, NULL, arrives) AS (customer_id, paid, got)"
    )
    date_bounds = checkpoint(
        endpoints.groupBy("customer_id").agg(
            F.min("got").alias("got"), F.max("paid").alias("paid")
        )
    )
    last_payments = date_bounds.selectExpr("customer_id AS receiver", "paid")
    candidates = lookup_join(routes, last_payments, "receiver", "inner").filter(
        "arrives <= paid"
    )
    route = struct("leaves", "arrives", "receiver")
    eligible_route = when(expr("got IS NULL OR got <= leaves"), route)
    return (
        lookup_join(
            candidates,
            date_bounds.drop("paid"),
            "customer_id",
            "inner",
            keys_like=routes,
        )
        .groupBy("customer_id")
        .agg(array(F.max(route), F.min(eligible_route)).alias("routes"))
        .select("customer_id", posexplode("routes").alias("way", "route"))
        .filter(isnotnull("route"))
        .select("customer_id", "way", "route.*")
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with its receiver's shortcut for the same ``way``, where the dates allow."""
    next_shortcuts = shortcuts.toDF(
        "receiver", "way", "next_leaves", "next_arrives", "next_receiver"
    )
    return (
        lookup_join(shortcuts, next_shortcuts, ["receiver", "way"], "inner")
        .filter("arrives <= next_leaves")
        .select("customer_id", "way", "leaves", "next_arrives", "next_receiver")
        .toDF(*shortcuts.columns)
    )


def _earliest_arrivals(reached_routes: DataFrame) -> DataFrame:
    """Return the earliest arrival date at each receiver over the eligible routes."""
    return (
        reached_routes.filter("leaves IS NULL OR leaves >= reached_on")
        .groupBy(col("receiver").alias("customer_id"))
        .agg(F.min(coalesce("arrives", "reached_on")).alias("reached_on"))
    )


def _earliest(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    earliest = F.min("reached_on")
    return (
        stack(reached.withColumn("previous", col("reached_on")), arrivals)
        .groupBy("customer_id")
        .agg(
            earliest.alias("reached_on"),
            (count_if("is_source") > 0).alias("is_source"),
            (~earliest.eqNullSafe(F.min("previous"))).alias("improved"),
        )
    )
