"""Graph queries over transfers between customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundsieve.network import communities, ranking, rings, tracing
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


@shown_by("-ring_amount", "ring_id", "customer_id")
def fraud_rings(
    spark: SparkSession,
    data_dir: str,
    min_size: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find groups of customers connected by large transfers."""
    warehouse = Warehouse(spark, data_dir)
    return rings.fraud_rings(warehouse.transfers, warehouse.alerts, min_size, policy)


@shown_by("-inner_amount", "group_id", "customer_id")
def circular_flow_groups(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find groups of customers whose large transfers form cycles."""
    return rings.circular_flow_groups(Warehouse(spark, data_dir).transfers, policy)


def layering_trace(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the earliest time funds from escalated customers could have reached each account."""
    warehouse = Warehouse(spark, data_dir)
    return tracing.layering_trace(warehouse.transfers, warehouse.alerts, policy)


@shown_by("-network_risk", "customer_id")
def network_risk_rank(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Rank customers by the risk propagated from escalated customers."""
    warehouse = Warehouse(spark, data_dir)
    return ranking.network_risk_rank(
        warehouse.transfers, warehouse.alerts, warehouse.customers, steps
    )


@shown_by("-escalated_members", "-cohesion", "community_id", "customer_id")
def ring_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities for review as potential fraud rings."""
    warehouse = Warehouse(spark, data_dir)
    return communities.ring_communities(warehouse.transfers, warehouse.alerts)
