"""Monthly transaction volume and flag rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    grouping,
    isnotnull,
    min_by,
    struct,
)
from pyspark.sql.types import DecimalType

from fundsieve.functions.arithmetic import percent
from fundsieve.functions.dates import month_start, year_period
from fundsieve.schemas import MONEY_TOTAL

_RATE_PCT = DecimalType(5, 2)


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Compute volume, flag rate, cumulative count and rolling flag rate per month and type.

    The rolling rate is the unweighted mean of the type's last three rounded monthly rates. The
    window is row-based, so it skips months without transactions.
    """
    month_window = Window.partitionBy("transaction_type").orderBy("month")
    rolling_rate = F.round(
        avg("flag_rate_pct").over(month_window.rowsBetween(-2, 0)), 2
    )
    return (
        transactions.groupBy(month_start("transaction_date"), "transaction_type")
        .agg(*_volume_aggs("flagged_count"))
        .withColumn(
            "flag_rate_pct", percent(col("flagged_count"), col("txn_count"), scale=2)
        )
        .withColumns(
            {
                "cumulative_count": F.sum("txn_count").over(month_window),
                "rolling_3m_flag_rate": rolling_rate.cast(_RATE_PCT),
            }
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
    )


def compute_monthly_type_trends(transactions: DataFrame) -> DataFrame:
    """Compute volume and flags per month and type, plus monthly subtotals marked ``is_total``."""
    return (
        transactions.groupBy(month_start("transaction_date"), "transaction_type")
        .agg(*_volume_aggs("flag_count"))
        .groupingSets(
            [["month", "transaction_type"], ["month"]], "month", "transaction_type"
        )
        .agg(
            (grouping("transaction_type") == 1).alias("is_total"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.sum("flag_count").alias("flag_count"),
        )
        .withColumn("flag_rate", col("flag_count") / col("txn_count"))
    )


def compute_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Compute monthly volume, flag count, flag rate and total amount, excluding null dates."""
    flag_count = count_if("is_flagged")
    return (
        transactions.filter(isnotnull("transaction_date"))
        .groupBy(month_start("transaction_date"))
        .agg(
            count("*").alias("total_txns"),
            flag_count.alias("total_flag_count"),
            (flag_count / count("*")).alias("flag_rate"),
            F.sum("amount_cad").alias("total_amount"),
        )
    )


def monthly_trends_for_year(transactions: DataFrame, year: int) -> DataFrame:
    """Run :func:`compute_monthly_totals` for one year, pushing the date filter down to the scan."""
    return compute_monthly_totals(
        transactions.filter(year_period(year).holds("transaction_date"))
    )


def summarize_monthly_flags(monthly_totals: DataFrame) -> DataFrame:
    """Reduce :func:`compute_monthly_totals` to one row: the most-flagged month and mean flag rate.

    Ties go to the earliest month, and all months are weighted equally in the mean.
    """
    # Round twice to remove floating-point error, so that an exact half rounds up.
    mean_rate = F.round(F.round(avg("flag_rate") * 100, 10), 2)
    return monthly_totals.agg(
        min_by("month", struct(-col("total_flag_count"), "month")).alias("peak_month"),
        F.max("total_flag_count").alias("peak_flags"),
        mean_rate.cast(_RATE_PCT).alias("avg_monthly_flag_rate_pct"),
    )


def _volume_aggs(flag_count_alias: str) -> list[Column]:
    return [
        count("*").alias("txn_count"),
        F.sum("amount_cad").alias("total_amount"),
        count_if("is_flagged").alias(flag_count_alias),
    ]
