"""Detect structuring: cash split into amounts that each stay under the reporting threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, desc, isnotnull, when

from fundsieve.functions.arithmetic import mean_amount
from fundsieve.functions.dates import trailing_days_window
from fundsieve.functions.rules import is_structuring_hit
from fundsieve.operators.velocity import (
    group_by_customer_day,
    max_window_count,
    with_customer_and_date,
)
from fundsieve.plans.ordering import get_top_rows
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL
from fundsieve.vocabulary import CASH_DEPOSIT


def summarize_structuring_activity(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the count, sum, mean and date range of hits per customer meeting the hit minimum."""
    return (
        transactions.filter(is_structuring_hit(policy) & isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount_cad").alias("total_amount"),
            mean_amount().alias("avg_amount"),
            F.min("transaction_date").alias("first_txn"),
            F.max("transaction_date").alias("last_txn"),
        )
        .filter(col("txn_count") >= policy.structuring_min_hits)
    )


def detect_structuring(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find customers with repeated cash just under the threshold, even without a master record."""
    return summarize_structuring_activity(transactions, policy).drop(
        "first_txn", "last_txn"
    )


def top_structuring(detections: DataFrame, limit: int = 5) -> DataFrame:
    """Return the customers from :func:`detect_structuring` with the most hits."""
    return get_top_rows(detections, [desc("txn_count"), "customer_id"], limit)


def find_structuring_suspects(
    transactions: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return structuring suspects in ``customers`` with their segment, rating and hit summary."""
    return customers.join(
        summarize_structuring_activity(transactions, policy), "customer_id"
    ).select(
        "customer_id",
        "segment",
        "risk_rating",
        col("txn_count").alias("near_threshold_txns"),
        "total_amount",
        "avg_amount",
        "first_txn",
        "last_txn",
    )


def enrich_structuring_suspects(
    transactions: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return suspects with hit clustering metrics and the ratio of their total to monthly income.

    A weekly payroll run is as repetitive as structuring, but never has two hits in one window.
    """
    suspects = (
        group_by_customer_day(transactions.filter(is_structuring_hit(policy)))
        .agg(count("*").alias("hits"), F.sum("amount_cad").alias("amount"))
        .withColumn(
            "in_window", F.sum("hits").over(trailing_days_window(policy.window_days))
        )
        .groupBy("customer_id")
        .agg(
            F.sum("hits").alias("near_threshold_txns"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
            max_window_count("in_window").alias("max_in_7_days"),
        )
        .filter(col("near_threshold_txns") >= policy.structuring_min_hits)
    )
    income = col("monthly_income_est")
    total = col("total_amount").cast("double")
    return (
        customers.select("customer_id", "segment", income)
        .join(suspects, "customer_id")
        .withColumn("clustered", col("max_in_7_days") >= 2)
        .withColumn("income_multiple", when(income > 0, total / income))
    )


def smurfing_windows(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find rolling windows where a customer's small cash deposits sum to at least the threshold."""
    amount = col("amount_cad")
    small_deposits = with_customer_and_date(transactions).filter(
        (col("transaction_type") == CASH_DEPOSIT)
        & (amount > 0)
        & (amount < policy.reporting_threshold)
    )
    window = trailing_days_window(policy.window_days)
    return (
        group_by_customer_day(small_deposits)
        .agg(
            count("*").alias("rows"),
            F.sum(amount).alias("total"),
            F.max(amount).alias("most"),
        )
        .select(
            "customer_id",
            date_from_unix_date("day_no").alias("window_end"),
            F.sum("rows").over(window).alias("deposit_count"),
            F.sum("total").over(window).cast(MONEY_TOTAL).alias("total_amount"),
            F.max("most").over(window).alias("largest_deposit"),
        )
        .filter(col("total_amount") >= policy.reporting_threshold)
    )
