"""Velocity checks for transaction bursts, which can indicate account takeover or layering.

Window functions run over daily counts per customer. Transactions are aggregated before the
shuffle, so even a customer with a third of all rows does not skew the window stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    unix_date,
    when,
)

from fundsieve.functions.dates import trailing_days_window
from fundsieve.plans.ordering import get_top_rows
from fundsieve.plans.sizes import get_shuffle_partitions
from fundsieve.policy import DEFAULT_POLICY, Policy

# A high-volume day's counts are split into chunks of this size so tasks can explode them in parallel.
_RUN_LENGTH = 1_000


def with_customer_and_date(transactions: DataFrame) -> DataFrame:
    """Filter to transactions with a non-null customer ID and transaction date."""
    return transactions.filter(isnotnull("customer_id") & isnotnull("transaction_date"))


def group_by_customer_day(transactions: DataFrame) -> GroupedData:
    """Group by ``customer_id`` and ``day_no``, the columns ``trailing_days_window`` expects."""
    return transactions.groupBy(
        "customer_id", unix_date("transaction_date").alias("day_no")
    )


def max_window_count(count_col: str) -> Column:
    """Return an aggregate for the maximum window count over dated rows, or 0 if all are undated."""
    return F.max(when(isnotnull("day_no"), col(count_col)).otherwise(0))


def compute_rolling_txn_count(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customer's rolling count over the trailing window for each transaction.

    Transactions on the same day get consecutive counts, continuing from the total of the earlier
    days in the window.
    """
    window_count = col("in_window")
    chunk_start = col("run_start")
    chunk_starts = sequence(
        window_count - col("rows") + 1, window_count, lit(_RUN_LENGTH)
    )
    chunk_counts = sequence(
        chunk_start, least(chunk_start + (_RUN_LENGTH - 1), window_count)
    )
    return (
        _compute_daily_window_counts(transactions, policy)
        .select(
            "customer_id",
            "day_no",
            window_count,
            explode(chunk_starts).alias("run_start"),
        )
        .repartition(
            get_shuffle_partitions(transactions.sparkSession),
            "customer_id",
            "day_no",
            chunk_start,
        )
        .select(
            "customer_id",
            date_from_unix_date("day_no").alias("transaction_date"),
            explode(chunk_counts).alias("rolling_count"),
        )
    )


def velocity_analysis(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return customers whose rolling count reaches the policy's velocity threshold.

    ``max_daily_burst`` is the customer's highest rolling count. ``high_velocity_days`` is the
    number of transactions (not days) at or above the threshold.
    """
    qualifying_rows = least("rows", col("in_window") - (policy.velocity_min_count - 1))
    return (
        _compute_daily_window_counts(transactions, policy)
        .filter(col("in_window") >= policy.velocity_min_count)
        .groupBy("customer_id")
        .agg(
            F.max("in_window").alias("max_daily_burst"),
            F.sum(qualifying_rows).alias("high_velocity_days"),
        )
    )


def top_velocity(bursts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the customers from :func:`velocity_analysis` with the largest bursts."""
    return get_top_rows(bursts, [desc("max_daily_burst"), "customer_id"], limit)


def find_burst_windows(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's sliding windows (one-day slide) that reach the velocity threshold."""
    return find_bursts_in_panes(aggregate_daily_panes(transactions, policy), policy)


def aggregate_daily_panes(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate daily counts into a ``days`` array per customer and window-length ``period``.

    This is a single aggregation, so it also works on streams. Each transaction is counted once but
    also updates both adjacent periods, so a streaming update includes every day of its windows.
    """
    day = unix_date("transaction_date")
    window_days = policy.window_days
    period_offset = col("shift")
    day_index = when(period_offset == 0, pmod(day, lit(window_days)))
    return (
        with_customer_and_date(transactions)
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy(
            "customer_id",
            (floor(day / window_days) + period_offset).cast("int").alias("period"),
        )
        .agg(
            array(*(count_if(day_index == n) for n in range(window_days))).alias("days")
        )
    )


def find_bursts_in_panes(
    panes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the burst windows in the output of :func:`aggregate_daily_panes`.

    Windows starting in a period are evaluated only if the next period is also present.
    """
    window_days = policy.window_days
    period_window = Window.partitionBy("customer_id").orderBy("period")
    has_next_period = lead("period").over(period_window) == col("period") + 1
    combined_days = concat("days", lead("days").over(period_window))
    window_sums = (
        sum(col("days")[start + n] for n in range(window_days))
        for start in range(window_days)
    )
    start_day = col("period") * window_days + col("slot")
    return (
        panes.withColumn("days", when(has_next_period, combined_days))
        .select(
            "customer_id",
            "period",
            posexplode(array(*window_sums)).alias("slot", "txn_count"),
        )
        .filter(col("txn_count") >= policy.velocity_min_count)
        .select(
            "customer_id",
            date_from_unix_date(start_day).alias("window_start"),
            date_from_unix_date(start_day + (window_days - 1)).alias("window_end"),
            "txn_count",
        )
    )


def _compute_daily_window_counts(transactions: DataFrame, policy: Policy) -> DataFrame:
    return (
        group_by_customer_day(with_customer_and_date(transactions))
        .agg(count("*").alias("rows"))
        .withColumn(
            "in_window", F.sum("rows").over(trailing_days_window(policy.window_days))
        )
    )
