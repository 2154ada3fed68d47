"""Transaction amount distributions: cash bands, a histogram and percentile profiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnotnull, lit, when
from pyspark.sql.types import DecimalType

from fundsieve.functions.arithmetic import ceil_to_cent, or_zero
from fundsieve.functions.rules import is_cash
from fundsieve.plans.buckets import with_bucket
from fundsieve.plans.quantiles import compute_exact_quantiles, approx_quantile_aggs

_BIN_EDGE_TYPE = DecimalType(20, 4)
_STRUCTURING_ZONE = "$9.5K–$9.999K ⚠"


def cash_amount_bands(transactions: DataFrame) -> DataFrame:
    """Bucket cash transactions into eight bands to show clustering below the reporting threshold."""
    amount = col("amount_cad")
    # Bands and labels for the cash chart. Null amounts fall into the last band.
    band = (
        when(amount < 1_000, "< $1K")
        .when(amount < 5_000, "$1K–$5K")
        .when(amount < 9_000, "$5K–$9K")
        .when(amount < 9_500, "$9K–$9.5K")
        .when(amount < 10_000, _STRUCTURING_ZONE)
        .when(amount == 10_000, "= $10K (Threshold)")
        .when(amount < 25_000, "$10K–$25K")
        .otherwise("> $25K")
    )
    return (
        transactions.filter(is_cash())
        .groupBy(band.alias("amount_band"))
        .agg(count("*").alias("txn_count"), F.sum(amount).alias("total_amount"))
        .withColumn("structuring_zone", col("amount_band") == _STRUCTURING_ZONE)
    )


def structuring_zone_count(bands: DataFrame) -> DataFrame:
    """Return one row with the structuring-zone transaction count from :func:`cash_amount_bands`."""
    zone_count = or_zero(F.sum("txn_count")).alias("structuring_zone_txns")
    return bands.filter("structuring_zone").agg(zone_count)


def amount_histogram(
    transactions: DataFrame, bins: int = 50, trim: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Count transactions below the ``trim`` quantile by type, flag and equal-width amount bin."""
    amount = col("amount_cad")
    cutoff = compute_exact_quantiles(transactions, "amount_cad", [trim]).first()
    trimmed = transactions.filter(
        amount < ceil_to_cent(cutoff["quantile"]) if cutoff else lit(False)
    )
    low, high = trimmed.agg(or_zero(F.min(amount)), or_zero(F.max(amount))).first()

    span = high - low
    edges = (
        [ceil_to_cent(low + span * step / bins) for step in range(1, bins)]
        if span
        else []
    )
    index = col("index")
    return (
        with_bucket(trimmed, "amount_cad", edges, "index")
        .groupBy("transaction_type", "is_flagged", index)
        .agg(count("*").alias("txn_count"))
        .select(
            "transaction_type",
            "is_flagged",
            (index + 1).alias("bin"),
            (lit(low) + lit(span) * index / bins).cast(_BIN_EDGE_TYPE).alias("bin_low"),
            (lit(low) + lit(span) * (index + 1) / bins)
            .cast(_BIN_EDGE_TYPE)
            .alias("bin_high"),
            "txn_count",
        )
    )


def approx_amount_profile(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 amounts per type and overall, using sketches in one scan."""
    p50, p95, p99 = approx_quantile_aggs("amount_cad", [0.5, 0.95, 0.99])
    return (
        transactions.filter(isnotnull("amount_cad"))
        .rollup("transaction_type")
        .agg(
            (grouping("transaction_type") == 1).alias("is_total"),
            count("*").alias("amount_count"),
            p50.alias("amount_p50"),
            p95.alias("amount_p95"),
            p99.alias("amount_p99"),
        )
    )
