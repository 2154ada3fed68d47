"""Point-in-time risk scores and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from fundsieve.functions.dates import (
    Period,
    date_literal,
    month_ends,
    month_start,
    year_period,
)
from fundsieve.functions.rules import is_decided, is_escalated
from fundsieve.operators.evaluation import area_under_curve
from fundsieve.operators.risk import (
    COUNT_COLUMNS,
    RISK_RESULT_COLUMNS,
    risk_events,
    sum_events,
    with_risk_score,
)
from fundsieve.plans.buckets import constant_array, with_bucket
from fundsieve.plans.frames import stack
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import DATE
from fundsieve.sources.warehouse import Book


def filter_by_period(tables: Book, period: Period) -> Book:
    """Return the base tables with transactions and alerts filtered to ``period``."""
    return Book(
        tables.customers,
        tables.transactions.filter(period.holds("transaction_date")),
        tables.alerts.filter(period.holds("alert_date")),
    )


def compute_scores_as_of(
    tables: Book, cutoffs: Sequence[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute every customer's features, score and tier as of each cutoff date (inclusive)."""
    cutoffs = sorted(set(cutoffs))
    return (
        _build_score_intervals(tables, cutoffs, policy)
        .withColumn("cutoff", _explode_cutoffs())
        .select(
            constant_array(cutoffs, DATE)[col("cutoff")].alias("as_of"),
            "customer_id",
            "risk_rating",
            "is_pep",
            *COUNT_COLUMNS,
            *RISK_RESULT_COLUMNS,
        )
    )


def risk_tier_history(
    tables: Book, year: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count customers per tier transition between consecutive month ends of ``year``."""
    cutoffs = month_ends(year)
    cutoff, tier = col("cutoff"), col("risk_tier")
    previous_tier = when(cutoff == col("first_cutoff"), col("tier_before")).otherwise(
        tier
    )
    return (
        _build_score_intervals(tables, cutoffs, policy)
        .filter(isnotnull("score_base"))
        .withColumn("tier_before", lag(tier).over(_customer_history_window()))
        .withColumn("cutoff", _explode_cutoffs())
        .filter(cutoff > 0)
        .groupBy(
            constant_array(cutoffs, DATE)[cutoff].alias("month_end"),
            previous_tier.alias("previous_tier"),
            tier,
        )
        .agg(count("*").alias("customer_count"))
    )


def tier_versions(
    tables: Book, start_dates: Sequence[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build each customer's SCD Type 2 tier history over the ascending ``start_dates``.

    Each date is scored using only earlier events. A version is valid from ``tier_since``
    (inclusive) to ``tier_until`` (exclusive), which is null for the latest version.
    """
    history_window = _customer_history_window()
    valid_from = constant_array(start_dates, DATE)[col("first_cutoff")]
    is_unchanged = lag("risk_tier").over(history_window).eqNullSafe(col("risk_tier"))
    return (
        _build_score_intervals(
            tables, [start - timedelta(days=1) for start in start_dates], policy
        )
        .withColumn("is_new", (col("first_cutoff") == 0) | ~is_unchanged)
        .filter("is_new")
        .withColumns(
            {
                "tier_since": valid_from,
                "tier_until": lead(valid_from).over(history_window),
            }
        )
        .select("customer_id", "segment", "risk_tier", "tier_since", "tier_until")
    )


def compute_score_performance_by_month(
    tables: Book, year: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the monthly ROC AUC of start-of-month scores for escalated versus closed alerts."""
    prior_month_ends = [
        date(year, month, 1) - timedelta(days=1) for month in range(1, 13)
    ]
    decisions = (
        tables.alerts.filter(is_decided() & year_period(year).holds("alert_date"))
        .groupBy("customer_id", month_start("alert_date"))
        .agg(
            count_if(is_escalated()).alias("positives"),
            count_if(~is_escalated()).alias("negatives"),
        )
    )
    scored = (
        _build_score_intervals(tables, prior_month_ends, policy)
        .filter(isnotnull("score_base"))
        .join(decisions, "customer_id")
        .filter((F.month("month") - 1).between(col("first_cutoff"), col("last_cutoff")))
    )
    escalated = col("positives")
    closed = col("negatives")
    return area_under_curve(scored, "composite_risk_score", by=["month"]).select(
        "month",
        escalated.alias("escalated"),
        closed.alias("closed"),
        (closed / (escalated + closed)).alias("false_positive_rate"),
        "auc",
    )


def _build_score_intervals(
    tables: Book, cutoffs: Sequence[date], policy: Policy
) -> DataFrame:
    """Return one scored row per customer and interval of cutoffs with unchanged features.

    ``first_cutoff`` and ``last_cutoff`` index the ascending ``cutoffs``. The tables are read once
    regardless of the number of cutoffs, and each customer has at most one row per cutoff.
    """
    events = risk_events(tables.transactions, tables.alerts, policy)
    events = events.filter(col("event_date") <= date_literal(cutoffs[-1]))
    bucket_edges = [cutoff + timedelta(days=1) for cutoff in cutoffs[:-1]]
    seed_rows = tables.customers.select("customer_id", lit(0).alias("first_cutoff"))
    bucketed_events = stack(
        with_bucket(events, "event_date", bucket_edges, "first_cutoff"), seed_rows
    )

    history_window = _customer_history_window()
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals = sum_events(bucketed_events, "first_cutoff").select(
        "customer_id",
        "first_cutoff",
        (lead("first_cutoff", 1, len(cutoffs)).over(history_window) - 1).alias(
            "last_cutoff"
        ),
        *(F.sum(name).over(cumulative_window).alias(name) for name in COUNT_COLUMNS),
    )
    return with_risk_score(intervals.join(tables.customers, "customer_id"))


def _customer_history_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("first_cutoff")


def _explode_cutoffs() -> Column:
    return explode(sequence("first_cutoff", "last_cutoff"))
