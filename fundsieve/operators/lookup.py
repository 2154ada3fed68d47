"""Transaction and customer lookups for the analyst UI."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from fundsieve.functions.arithmetic import null_to_false
from fundsieve.functions.rules import in_high_risk_country, is_open
from fundsieve.functions.text import format_currency, map_lookup
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize_for_join
from fundsieve.policy import DEFAULT_POLICY, Number, Policy
from fundsieve.schemas import TRANSACTIONS
from fundsieve.vocabulary import (
    ALL,
    HIGH_RISK_JURISDICTION,
    ROUND_AMOUNT_CASH,
    STRUCTURING,
)

# Style class for each flag reason on the monitoring screen.
_FLAG_CLASSES = {
    STRUCTURING: "flag-red",
    HIGH_RISK_JURISDICTION: "flag-orange",
    ROUND_AMOUNT_CASH: "flag-yellow",
}


def passes_filters(
    flagged_only: Column,
    min_amount: Column,
    transaction_type: Column,
    date_from: Column,
    date_to: Column,
) -> Column:
    """Build a predicate that applies all non-null transaction filters. Bounds are inclusive.

    Spark removes null filters through constant folding and pushes the rest down to the scan.
    """
    transaction_date = col("transaction_date")
    return (
        (~null_to_false(flagged_only) | col("is_flagged"))
        & (min_amount.isNull() | (col("amount_cad") >= min_amount))
        & (transaction_type.isNull() | (col("transaction_type") == transaction_type))
        & (date_from.isNull() | (transaction_date >= date_from))
        & (date_to.isNull() | (transaction_date <= date_to))
    )


def filter_transactions(
    transactions: DataFrame,
    *,
    flagged_only: bool | None = None,
    min_amount: Number | None = None,
    transaction_type: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    risk_tier: str | None = None,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return transactions that match all filters; None or ``All`` disables a filter.

    ``risk_tier`` filters on the customer's tier and requires the customer ``scores``.
    """
    filter_values = (flagged_only, min_amount, transaction_type, date_from, date_to)
    filtered = transactions.filter(
        passes_filters(
            *(lit(None if value == ALL else value) for value in filter_values)
        )
    )
    if risk_tier in (None, ALL):
        return filtered
    if scores is None:
        raise ValueError("filtering by risk tier needs the customers' scores")
    tier_customer_ids = scores.filter(col("risk_tier") == risk_tier).select(
        "customer_id"
    )
    return lookup_join(filtered, tier_customer_ids, "customer_id", "left_semi").select(
        *transactions.columns
    )


def customers_under_review(customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Filter the customer master, or any per-customer result, to customers with an open alert."""
    return customers.join(
        alerts.filter(is_open()).select("customer_id").distinct(), "customer_id"
    )


def transactions_under_review(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return transactions referenced by an open alert."""
    alerted_ids = materialize_for_join(
        alerts.filter(is_open()).select("transaction_id").distinct()
    )
    return lookup_join(transactions, alerted_ids, "transaction_id", "left_semi")


def customer_lookup(customers: DataFrame, customer_id: str) -> DataFrame:
    """Look up an id in the customer master or any per-customer result; empty if not found."""
    return customers.filter(col("customer_id") == customer_id)


def mark_high_risk(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``is_high_risk_jurisdiction``, which is never null."""
    is_high_risk = null_to_false(in_high_risk_country(policy))
    return transactions.withColumn("is_high_risk_jurisdiction", is_high_risk)


def transaction_detail(
    transactions: DataFrame,
    transaction_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate transactions by id and add ``is_high_risk_jurisdiction``.

    Among duplicates, the row that sorts first by the remaining columns is kept. If
    ``transaction_id`` is given, only that transaction is returned.
    """
    if transaction_id is not None:
        transactions = transactions.filter(col("transaction_id") == transaction_id)
    key, *value_columns = TRANSACTIONS.names
    deduplicated = transactions.groupBy(key).agg(
        F.min(struct(*value_columns)).alias("first")
    )
    return mark_high_risk(deduplicated.select(key, "first.*"), policy)


def transaction_monitor_view(transactions: DataFrame) -> DataFrame:
    """Format transactions for the monitoring screen, adding a currency string and style class."""
    flag_class = coalesce(map_lookup(col("flag_reason"), _FLAG_CLASSES), lit(""))
    return transactions.drop("channel").withColumns(
        {"amount_text": format_currency(col("amount_cad")), "flag_class": flag_class}
    )
