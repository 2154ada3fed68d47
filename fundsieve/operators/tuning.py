"""Detector tuning: compare detectors with each other and with analyst decisions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from fundsieve.functions import rules
from fundsieve.functions.arithmetic import null_to_false
from fundsieve.functions.dates import trailing_days_window
from fundsieve.operators.velocity import group_by_customer_day, max_window_count
from fundsieve.plans.joins import lookup_join
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.warehouse import Book

_PATTERNS = ("structuring", "high_velocity", "high_risk_country", "round_cash")


def summarize_alert_history(alerts: DataFrame) -> DataFrame:
    """Return ``alert_count`` and ``escalations`` for each customer with alerts."""
    return alerts.groupBy("customer_id").agg(
        count("*").alias("alert_count"),
        count_if(rules.is_escalated()).alias("escalations"),
    )


def customer_watchlist(
    tables: Book, min_patterns: int = 2, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return known customers who match at least ``min_patterns`` of the four risk patterns.

    All patterns are evaluated in a single scan of the transactions.
    """
    customer_patterns = (
        group_by_customer_day(tables.transactions)
        .agg(
            count("*").alias("rows"),
            count_if(rules.is_structuring_hit(policy)).alias("hits"),
            bool_or(null_to_false(rules.rule_high_risk_country(policy))).alias(
                "high_risk_country"
            ),
            bool_or(null_to_false(rules.rule_round_cash(policy))).alias("round_cash"),
        )
        .withColumn(
            "in_window", F.sum("rows").over(trailing_days_window(policy.window_days))
        )
        .groupBy("customer_id")
        .agg(
            (F.sum("hits") >= policy.structuring_min_hits).alias("structuring"),
            (max_window_count("in_window") >= policy.velocity_min_count).alias(
                "high_velocity"
            ),
            bool_or("high_risk_country").alias("high_risk_country"),
            bool_or("round_cash").alias("round_cash"),
        )
        .withColumn("pattern_count", sum(col(name).cast("int") for name in _PATTERNS))
        .filter(col("pattern_count") >= min_patterns)
    )
    return (
        tables.customers.select("customer_id", "risk_rating", "is_pep")
        .join(customer_patterns, "customer_id")
        .join(summarize_alert_history(tables.alerts), "customer_id", "left")
        .fillna(0, ["alert_count", "escalations"])
    )


def backtest_rules(
    transactions: DataFrame, alerts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the screening rules against the source system's flags and alert outcomes."""
    decisions = (
        alerts.filter(rules.is_decided())
        .groupBy("transaction_id")
        .agg(bool_or(rules.is_escalated()).alias("was_escalated"))
    )
    reason = coalesce(
        rules.first_matching_reason(rules.screening_rules(policy)), lit("NONE")
    )
    screened = transactions.select(
        "transaction_id", "is_flagged", reason.alias("rule_reason")
    )
    flagged_count = count_if("is_flagged")
    escalated_count = count_if("was_escalated")
    decided_count = count("was_escalated")
    return (
        lookup_join(screened, decisions, "transaction_id")
        .groupBy("rule_reason")
        .agg(
            count("*").alias("txn_count"),
            flagged_count.alias("stored_flagged"),
            (count("*") - flagged_count).alias("stored_unflagged"),
            escalated_count.alias("escalated"),
            (decided_count - escalated_count).alias("closed"),
            try_divide(escalated_count, decided_count).alias("escalated_share"),
        )
    )


def threshold_sweep(
    transactions: DataFrame,
    alerts: DataFrame,
    structuring_bands: Sequence[int] = (250, 500, 1_000),
    structuring_hits: Sequence[int] = (2, 3, 5),
    velocity_days: Sequence[int] = (3, 7, 14),
    velocity_counts: Sequence[int] = (5, 10, 20),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count the customers flagged by each detector setting, and how many were ever escalated.

    A single scan computes per-customer metrics for every structuring band and velocity window.
    Each setting is then just a filter on those metrics.
    """
    hit_conditions = {
        f"structuring_{band}": rules.is_structuring_hit(
            replace(policy, structuring_band=band)
        )
        for band in structuring_bands
    }
    window_counts = {
        f"velocity_{n}": F.sum("rows").over(trailing_days_window(n))
        for n in velocity_days
    }
    customer_metrics = (
        group_by_customer_day(transactions.filter(isnotnull("customer_id")))
        .agg(
            count("*").alias("rows"),
            *(count_if(is_hit).alias(n) for n, is_hit in hit_conditions.items()),
        )
        .withColumns(window_counts)
        .groupBy("customer_id")
        .agg(
            *(F.sum(n).alias(n) for n in hit_conditions),
            *(max_window_count(n).alias(n) for n in window_counts),
        )
        .join(summarize_alert_history(alerts), "customer_id", "left")
    )
    was_escalated = col("escalations") > 0

    def evaluate_setting(detector: str, width: int, min_count: int) -> Column:
        is_flagged = col(f"{detector}_{width}") >= min_count
        return struct(
            lit(detector),
            lit(width),
            lit(min_count),
            count_if(is_flagged),
            count_if(is_flagged & was_escalated),
        )

    settings = [
        *product(["structuring"], structuring_bands, structuring_hits),
        *product(["velocity"], velocity_days, velocity_counts),
    ]
    return (
        customer_metrics.agg(
            array(*(evaluate_setting(*setting) for setting in settings)).alias(
                "outcomes"
            )
        )
        .select(inline("outcomes"))
        .toDF(
            "detector", "width", "min_count", "raised_customers", "escalated_customers"
        )
    )
