"""Build network edges from transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from fundsieve.functions.rules import is_escalated
from fundsieve.plans.joins import lookup_join
from fundsieve.policy import Number


def transfer_links(transfers: DataFrame, above: Number) -> DataFrame:
    """Return deduplicated transfers with an amount greater than ``above``, excluding self-transfers."""
    sender = col("from_customer_id")
    receiver = col("to_customer_id")
    return (
        transfers.filter((col("amount_cad") > above) & (sender != receiver))
        .distinct()
        .select(
            sender.alias("sender"),
            receiver.alias("receiver"),
            "transfer_date",
            "amount_cad",
        )
    )


def aggregate_flows(links: DataFrame) -> DataFrame:
    """Return the number of ``transfers`` and total ``amount`` for each sender-receiver pair."""
    return links.groupBy("sender", "receiver").agg(
        count("*").alias("transfers"), F.sum("amount_cad").alias("amount")
    )


def label_endpoints(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the sender and receiver labels as ``src`` and ``dst``, dropping links that lack either.

    ``labels`` has two columns, an id and its label. ``links`` is sampled, so it should be materialized.
    """
    with_src_label = lookup_join(links, labels.toDF("sender", "src"), "sender", "inner")
    return lookup_join(
        with_src_label, labels.toDF("receiver", "dst"), "receiver", "inner", links
    )


def escalated_customers(alerts: DataFrame) -> DataFrame:
    """Return each escalated customer with its ``escalations`` count and ``first_escalated`` date."""
    return (
        alerts.filter(is_escalated() & isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("escalations"),
            F.min("alert_date").alias("first_escalated"),
        )
    )
