"""Alert queue metrics, triage and updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from fundsieve.functions.arithmetic import mean_amount, or_zero, percent
from fundsieve.functions.dates import date_literal
from fundsieve.functions.rules import is_escalated, is_high_value, is_open
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.ordering import number_rows
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY_TOTAL


def alert_kpis(alerts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row with the alert count, escalation rate, mean amount and high-value count."""
    escalation_rate = percent(count_if(is_escalated()), greatest(count("*"), lit(1)))
    return alerts.agg(
        count("*").alias("total_alerts"),
        escalation_rate.alias("escalation_rate_pct"),
        mean_amount().alias("avg_alert_amount_cad"),
        count_if(is_high_value(policy)).alias("high_value_alerts"),
    )


def alert_breakdowns(alerts: DataFrame) -> DataFrame:
    """Count alerts by status, by reason and by analyst, in one pass."""
    return (
        alerts.unpivot(
            [], ["status", "flag_reason", "assigned_to"], "dimension", "value"
        )
        .filter(isnotnull("value"))
        .groupBy("dimension", "value")
        .agg(count("*").alias("alert_count"))
    )


def alert_aging(alerts: DataFrame) -> DataFrame:
    """Break down each analyst's queue by status."""
    queue_size = F.sum("alert_count").over(Window.partitionBy("assigned_to"))
    return (
        alerts.groupBy("assigned_to", "status")
        .agg(
            count("*").alias("alert_count"),
            mean_amount().alias("avg_amount"),
            F.sum("amount_cad").alias("total_amount"),
        )
        .withColumn("pct_of_analyst_queue", percent(col("alert_count"), queue_size))
    )


def open_alert_ages(
    alerts: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate open alerts by analyst and age band; alerts dated after ``as_of`` have unknown age."""
    days = datediff(date_literal(as_of), "alert_date")
    age = when(days >= 0, days)
    age_band = (
        when(age.isNull(), "unknown")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .otherwise("91+")
    )
    return (
        alerts.filter(is_open())
        .groupBy("assigned_to", age_band.alias("age_band"))
        .agg(
            count("*").alias("alert_count"),
            F.sum("amount_cad").alias("total_amount"),
            count_if(is_high_value(policy)).alias("high_value_alerts"),
            F.max(age).alias("oldest_days"),
        )
    )


def alert_triage_queue(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank open alerts within each analyst's queue, highest customer risk score first."""
    scored = lookup_join(
        alerts.filter(is_open()).select(
            "alert_id", "assigned_to", "customer_id", "amount_cad"
        ),
        scores.select("customer_id", "composite_risk_score"),
        "customer_id",
    )
    priority = [desc("composite_risk_score"), desc("amount_cad"), "alert_id"]
    return number_rows(
        scored, priority, "queue_position", within=["assigned_to"]
    ).select(
        "alert_id",
        "assigned_to",
        "queue_position",
        "customer_id",
        "amount_cad",
        "composite_risk_score",
    )


def analyst_workload(alerts: DataFrame) -> DataFrame:
    """Return the alert count and total amount per analyst and status."""
    return alerts.groupBy("assigned_to", "status").agg(
        count("*").alias("alert_count"),
        or_zero(F.sum("amount_cad")).alias("total_amount"),
    )


def apply_workload_deltas(workload: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add signed count and amount deltas to an :func:`analyst_workload`, dropping empty groups."""
    return (
        stack(workload, deltas)
        .groupBy("assigned_to", "status")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .filter("alert_count > 0")
    )


def latest_changes(updates: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return each alert's latest ``new_status`` and ``new_assigned_to``, or null if never set.

    Updates are ordered by ``changed_at``, with ties going to the highest ``update_id``, so
    out-of-order and duplicate updates do not affect the result.
    """

    def last_non_null(name: str) -> Column:
        change = when(isnotnull(name), struct("changed_at", "update_id", name))
        return F.max(change)[name].alias(f"new_{name}")

    return updates.groupBy("alert_id").agg(
        last_non_null("status"), last_non_null("assigned_to"), *extra_aggregates
    )


def apply_changes(
    alerts: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply :func:`latest_changes` to the alerts; ``how="inner"`` returns only matched alerts."""
    return (
        alerts.join(changes, "alert_id", how)
        .withColumns(
            {name: coalesce(f"new_{name}", name) for name in ("status", "assigned_to")}
        )
        .drop("new_status", "new_assigned_to")
    )
