"""Per-customer and per-country aggregates for the monitoring report, computed in one scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, isnotnull, when

from fundsieve.functions.arithmetic import or_zero, percent, rounded_ratio
from fundsieve.functions.rules import in_high_risk_country, is_structuring_hit
from fundsieve.operators.quality import build_issues_from_counts, row_error_conditions
from fundsieve.operators.risk import (
    transaction_features,
    with_activity,
    with_risk_score,
)
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY, MONEY_TOTAL
from fundsieve.sources.warehouse import Book

_KEYS = ("customer_id", "counterparty_country")


def activity_totals(
    transactions: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum risk features, structuring hits and row errors per customer and per country.

    ``is_country`` marks the country rows, and both groupings include null keys. Dates are not part
    of the grouping key, so each task shuffles only one row per customer.
    """
    is_hit = is_structuring_hit(policy)
    metric_columns = {
        **transaction_features(policy),
        **{
            name: is_invalid.cast("int")
            for name, is_invalid in row_error_conditions(as_of).items()
        },
        "with_amount": isnotnull("amount_cad").cast("int"),
        "hits": is_hit.cast("int"),
        "hit_amount": when(is_hit, col("amount_cad")),
    }
    is_country = (grouping("customer_id") == 1).alias("is_country")
    return (
        transactions.withColumns(metric_columns)
        .groupingSets([[key] for key in _KEYS], *_KEYS)
        .agg(is_country, *(F.sum(name).alias(name) for name in metric_columns))
    )


def structuring(activity: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Derive the output of ``detect_structuring`` from the activity totals."""
    total = col("hit_amount").cast(MONEY_TOTAL)
    return activity.filter(
        isnotnull("customer_id") & (col("hits") >= policy.structuring_min_hits)
    ).select(
        "customer_id",
        col("hits").alias("txn_count"),
        total.alias("total_amount"),
        rounded_ratio(total, col("hits"), 2).cast(MONEY).alias("avg_amount"),
    )


def jurisdiction_exposure(
    activity: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive the output of the standalone ``jurisdiction_exposure`` from the activity totals."""
    txn_count = col("total_txns")
    total = col("total_amount")
    flagged = or_zero("flagged_txns")
    return activity.filter(isnotnull("counterparty_country")).select(
        "counterparty_country",
        txn_count.alias("txn_count"),
        or_zero(total).alias("total_cad"),
        rounded_ratio(total, col("with_amount"), 2).cast(MONEY).alias("avg_amount"),
        flagged.alias("flagged"),
        in_high_risk_country(policy).alias("is_high_risk"),
        percent(flagged, txn_count).alias("flag_rate_pct"),
    )


def risk_scores(activity: DataFrame, tables: Book) -> DataFrame:
    """Derive the output of ``customer_risk_scores`` from the activity totals."""
    features = activity.select("customer_id", *transaction_features())
    features = features.withColumn(
        "total_amount", col("total_amount").cast(MONEY_TOTAL)
    )
    return with_risk_score(with_activity(tables, features))


def quality_issues(activity: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Derive the output of the standalone ``quality_issues`` from the activity totals."""
    error_counts = (
        or_zero(F.sum(name)).alias(name) for name in row_error_conditions(as_of)
    )
    inactive = customers.join(
        activity.filter("NOT is_country"), "customer_id", "left_anti"
    )
    return build_issues_from_counts(
        activity.filter("is_country").agg(*error_counts), inactive
    )
