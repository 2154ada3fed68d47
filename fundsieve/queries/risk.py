"""Customer risk queries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundsieve.functions.dates import half_year_periods, quarter_ends
from fundsieve.jobs import audit
from fundsieve.operators import lookup, risk, risk_history, stability
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import YEAR, resolve_output_folder
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


def customer_risk_features(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer with the activity features used for risk scoring."""
    return risk.customer_risk_features(Warehouse(spark, data_dir).book, policy)


@shown_by("-composite_risk_score", "customer_id")
def customer_risk_scores(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's risk score from 0 to 100, with its components and tier."""
    return risk.customer_risk_scores(Warehouse(spark, data_dir).book, policy)


@shown_by("-composite_risk_score", "customer_id")
def risk_score_breakdown(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's score under the dashboard's rules, with a nested breakdown."""
    return risk.risk_score_breakdown(Warehouse(spark, data_dir).book, policy)


def risk_distribution(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distribution of risk tiers across customer segments."""
    return risk.compute_risk_distribution(customer_risk_scores(spark, data_dir, policy))


@shown_by("-customer_count")
def risk_tier_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count customers per risk tier."""
    return risk.count_customers_by_tier(customer_risk_scores(spark, data_dir, policy))


def risk_tier_share(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each risk tier's share of its customer segment."""
    return risk.compute_risk_tier_share(customer_risk_scores(spark, data_dir, policy))


def top_critical_customers(
    spark: SparkSession, data_dir: str, limit: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the highest-scoring customers in the Critical tier."""
    return risk.top_critical_customers(
        customer_risk_scores(spark, data_dir, policy), limit
    )


@shown_by("-composite_risk_score", "customer_id")
def filter_risk_scores(
    spark: SparkSession,
    data_dir: str,
    tier: str | None = None,
    segment: str | None = None,
    min_score: Decimal | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Filter customer risk scores by tier, segment and minimum score."""
    scores_df = customer_risk_scores(spark, data_dir, policy)
    return risk.filter_risk_scores(scores_df, tier, segment, min_score)


def customer_risk_profile(
    spark: SparkSession,
    data_dir: str,
    customer_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the record and score explanation for one customer, or for all with an open alert."""
    base_tables = Warehouse(spark, data_dir).book
    profiles_df = risk.customer_risk_profile(
        risk.customer_risk_scores(base_tables, policy)
    )
    if customer_id is None:
        return lookup.customers_under_review(profiles_df, base_tables.alerts)
    return lookup.customer_lookup(profiles_df, customer_id)


def risk_tier_history(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return risk tier transitions between consecutive month ends."""
    return risk_history.risk_tier_history(Warehouse(spark, data_dir).book, year, policy)


def score_audit_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Log every customer's score with its features at each quarter end."""
    base_tables = Warehouse(spark, data_dir).book
    folder = resolve_output_folder(spark, out_dir)
    return audit.log_scoring_runs(base_tables, quarter_ends(year), folder, policy)


def risk_score_drift(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure risk score drift between the two halves of the year."""
    base_tables = Warehouse(spark, data_dir).book
    period_tables = [
        risk_history.filter_by_period(base_tables, period)
        for period in half_year_periods(year)
    ]
    before_df, after_df = (
        risk.customer_risk_scores(tables, policy) for tables in period_tables
    )
    return stability.compute_risk_score_drift(before_df, after_df, policy)


def score_performance_by_month(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure how well the risk score separates escalated alerts from false positives by month."""
    return risk_history.compute_score_performance_by_month(
        Warehouse(spark, data_dir).book, year, policy
    )
