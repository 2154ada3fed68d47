"""Layering detection: funds moved out shortly after being deposited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, isnotnull, last, lit, when

from fundsieve.functions.rules import is_large
from fundsieve.operators.velocity import with_customer_and_date
from fundsieve.plans.joins import lookup_join
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.vocabulary import DEPOSIT_TYPES, OUTFLOW_TYPES

_CUSTOMER_DAY_KEYS = ["customer_id", "transaction_date"]


def rapid_movement(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find large outflows that move most of a customer's latest daily deposit total.

    The deposits must fall within the policy's lookback window. Deposit totals are forward-filled
    over one row per customer and day, then joined to the outflows on those keys, so each outflow
    is compared with at most one day of deposits.
    """
    transaction_type = col("transaction_type")
    amount = col("amount_cad")
    is_deposit = transaction_type.isin(*DEPOSIT_TYPES) & (amount > 0)
    is_large_outflow = transaction_type.isin(*OUTFLOW_TYPES) & is_large(policy)
    valid_transactions = with_customer_and_date(transactions)

    cumulative_window = (
        Window.partitionBy("customer_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deposit_date = when(isnotnull("deposited"), col("transaction_date"))
    recent_deposits = (
        valid_transactions.filter(is_deposit | is_large_outflow)
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(
            F.sum(when(is_deposit, amount)).alias("deposited"),
            bool_or(is_large_outflow).alias("has_outflow"),
        )
        .withColumns(
            {
                "deposit_date": F.max(deposit_date).over(cumulative_window),
                "deposit_total": last("deposited", ignorenulls=True).over(
                    cumulative_window
                ),
            }
        )
        .withColumn("days_held", datediff("transaction_date", "deposit_date"))
        .filter(col("has_outflow") & (col("days_held") < policy.window_days))
    )
    outflows = valid_transactions.filter(is_large_outflow).select(
        "transaction_id", *_CUSTOMER_DAY_KEYS, amount
    )
    deposit_total = col("deposit_total")
    return (
        lookup_join(outflows, recent_deposits, _CUSTOMER_DAY_KEYS, "inner")
        .filter(
            amount.between(
                deposit_total * lit(policy.pass_through_share), deposit_total
            )
        )
        .select(*outflows.columns, "deposit_date", deposit_total, "days_held")
    )
