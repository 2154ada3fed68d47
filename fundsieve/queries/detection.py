"""Queries that detect suspicious transactions and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundsieve.functions import rules
from fundsieve.operators import (
    amounts,
    layering,
    outliers,
    recurrence,
    screening,
    structuring,
    tuning,
    velocity,
)
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import resolve_output_folder
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.outputs import publish
from fundsieve.sources.warehouse import Warehouse


def rule_near_threshold(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return transactions of any type just below the reporting threshold."""
    return Warehouse(spark, data_dir).transactions.filter(
        rules.rule_near_threshold(policy)
    )


def rule_round_cash(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return cash transactions with large round amounts."""
    return Warehouse(spark, data_dir).transactions.filter(rules.rule_round_cash(policy))


def rule_high_risk_country(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return large transactions with a counterparty in a high-risk country."""
    return Warehouse(spark, data_dir).transactions.filter(
        rules.rule_high_risk_country(policy)
    )


def rule_hits(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Evaluate each screening rule independently on stored transactions to show overlaps."""
    return screening.rule_hits(Warehouse(spark, data_dir).transactions, policy)


def flag_transactions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add a flag and at most one reason to every row in the feed."""
    return screening.flag_transactions(
        Warehouse(spark, data_dir).feed.drop("posted_at"), policy
    )


@shown_by("-txn_count", "customer_id")
def detect_structuring(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find customers with repeated cash transactions just below the reporting threshold."""
    return structuring.detect_structuring(
        Warehouse(spark, data_dir).transactions, policy
    )


def top_structuring(
    spark: SparkSession, data_dir: str, limit: int = 5, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customers with the most cash transactions just below the threshold."""
    return structuring.top_structuring(
        detect_structuring(spark, data_dir, policy), limit
    )


@shown_by("-near_threshold_txns", "-total_amount", "customer_id")
def structuring_suspects(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return known customers suspected of structuring, with segment, rating and date range."""
    warehouse = Warehouse(spark, data_dir)
    return structuring.find_structuring_suspects(
        warehouse.transactions, warehouse.customers, policy
    )


@shown_by("-max_in_7_days", "-income_multiple", "customer_id")
def structuring_in_context(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Enrich structuring suspects with their income and how their hits cluster in time."""
    warehouse = Warehouse(spark, data_dir)
    return structuring.enrich_structuring_suspects(
        warehouse.transactions, warehouse.customers, policy
    )


def smurfing_windows(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find seven-day windows in which a customer's small cash deposits add up to the threshold."""
    return structuring.smurfing_windows(Warehouse(spark, data_dir).transactions, policy)


@shown_by("-txn_count")
def cash_amount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cash transactions by amount band to show clustering below the threshold."""
    return amounts.cash_amount_bands(Warehouse(spark, data_dir).transactions)


def structuring_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cash transactions in the band just below the threshold."""
    return amounts.structuring_zone_count(cash_amount_bands(spark, data_dir))


def rolling_txn_count(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the customer's rolling seven-day transaction count for each transaction."""
    return velocity.compute_rolling_txn_count(
        Warehouse(spark, data_dir).transactions, policy
    )


@shown_by("-max_daily_burst", "customer_id")
def velocity_analysis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find customers with high transaction velocity in a seven-day window."""
    return velocity.velocity_analysis(Warehouse(spark, data_dir).transactions, policy)


def top_velocity(
    spark: SparkSession, data_dir: str, limit: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customers with the highest peak transaction velocity."""
    return velocity.top_velocity(velocity_analysis(spark, data_dir, policy), limit)


def rapid_movement(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find large outflows that follow a deposit of a similar amount within days."""
    return layering.rapid_movement(Warehouse(spark, data_dir).transactions, policy)


@shown_by("-amount_cad", "transaction_id")
def amount_anomalies(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return transactions whose amount is an outlier for their type."""
    return outliers.amount_anomalies(Warehouse(spark, data_dir).transactions, policy)


def anomaly_rule_overlap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the amount outliers already flagged by the screening rules."""
    return outliers.anomaly_rule_overlap(amount_anomalies(spark, data_dir, policy))


def approx_amount_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish outliers based on approximate quartiles and count them by transaction type."""
    transactions_df = Warehouse(spark, data_dir).transactions
    # Quantile sketches can vary between runs; materialize so the report and the filter agree.
    quartiles_df = materialize(outliers.approximate_quartiles(transactions_df))
    outliers_df = outliers.filter_iqr_outliers(transactions_df, quartiles_df, policy)
    published_df = publish(
        outliers_df, f"{resolve_output_folder(spark, out_dir)}/outliers"
    )
    return outliers.outlier_counts(quartiles_df, published_df)


@shown_by("-pattern_count", "-escalations", "customer_id")
def customer_watchlist(
    spark: SparkSession,
    data_dir: str,
    min_patterns: int = 2,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return customers who match multiple suspicious patterns, with their alert history."""
    return tuning.customer_watchlist(
        Warehouse(spark, data_dir).book, min_patterns, policy
    )


def rule_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the screening rules against historical flags and alert outcomes."""
    warehouse = Warehouse(spark, data_dir)
    return tuning.backtest_rules(warehouse.transactions, warehouse.alerts, policy)


@shown_by("detector", "width", "min_count")
def threshold_sweep(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the customers flagged at each setting of the structuring and velocity detectors."""
    warehouse = Warehouse(spark, data_dir)
    return tuning.threshold_sweep(
        warehouse.transactions, warehouse.alerts, policy=policy
    )


@shown_by("-near_threshold_payments", "-payments", "customer_id", "first_date")
def recurring_payments(
    spark: SparkSession,
    data_dir: str,
    min_payments: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find weekly, fortnightly and monthly series of similar payments, such as payroll."""
    transactions_df = Warehouse(spark, data_dir).transactions
    return recurrence.recurring_payments(transactions_df, min_payments, policy)
