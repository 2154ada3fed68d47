"""Amount outlier detection per transaction type, using interquartile range (IQR) fences."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, floor, isnotnull, lit

from fundsieve.functions.arithmetic import null_to_false, percent
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import statistics_join
from fundsieve.plans.quantiles import compute_exact_quantiles, approx_quantile_aggs
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import MONEY

_QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# Transaction columns dropped from the outlier output.
_EXCLUDED_COLUMNS = ("channel", "counterparty_country", "flag_reason")


def exact_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute the interpolated amount quartiles ``q1`` and ``q3`` per transaction type."""
    quartiles = compute_exact_quantiles(
        transactions, "amount_cad", _QUARTILES, by=["transaction_type"]
    )
    return quartiles.groupBy("transaction_type").agg(
        F.min("quantile").alias("q1"), F.max("quantile").alias("q3")
    )


def approximate_quartiles(transactions: DataFrame) -> DataFrame:
    """Compute ``amount_count`` and sketch-based quartiles per transaction type in a single scan."""
    q1, q3 = approx_quantile_aggs("amount_cad", _QUARTILES)
    return (
        transactions.filter(isnotnull("amount_cad"))
        .groupBy("transaction_type")
        .agg(count("*").alias("amount_count"), q1.alias("q1"), q3.alias("q3"))
    )


def filter_iqr_outliers(
    transactions: DataFrame, quartiles: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return transactions strictly outside their type's fences; ``is_high`` marks high outliers."""
    q1 = col("q1")
    q3 = col("q3")
    amount = col("amount_cad")
    # Rounding the fences inward to whole cents gives the same result and avoids a per-row cast.
    fences = quartiles.select(
        "transaction_type",
        ceil(q1 - (q3 - q1) * lit(policy.lower_fence), 2).try_cast(MONEY).alias("low"),
        floor(q3 + (q3 - q1) * lit(policy.upper_fence), 2)
        .try_cast(MONEY)
        .alias("high"),
    )
    is_high = amount > col("high")
    return (
        statistics_join(transactions, fences, ["transaction_type"])
        .filter((amount < col("low")) | is_high)
        .withColumn("is_high", null_to_false(is_high))
        .drop("low", "high", *_EXCLUDED_COLUMNS)
    )


def amount_anomalies(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Detect amount outliers using exact quartiles."""
    outliers = filter_iqr_outliers(transactions, exact_quartiles(transactions), policy)
    return outliers.drop("is_high").withColumn("is_anomaly", lit(True))


def outlier_counts(quartiles: DataFrame, outliers: DataFrame) -> DataFrame:
    """Add low, high and flagged outlier counts to the output of :func:`approximate_quartiles`."""
    return (
        stack(quartiles, outliers)
        .groupBy("transaction_type")
        .agg(
            *(F.max(name).alias(name) for name in ("amount_count", "q1", "q3")),
            count_if(~col("is_high")).alias("low_outliers"),
            count_if("is_high").alias("high_outliers"),
            count_if("is_flagged").alias("flagged_outliers"),
        )
    )


def anomaly_rule_overlap(outliers: DataFrame) -> DataFrame:
    """Return one row with the outlier count and how many were already flagged by the rules."""
    flagged_count = count_if("is_flagged")
    return outliers.agg(
        count("*").alias("outliers"),
        flagged_count.alias("flagged_outliers"),
        percent(flagged_count, count("*")).alias("flagged_outlier_pct"),
    )
