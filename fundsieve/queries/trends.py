"""Queries for monthly trends and transaction amount distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundsieve.operators import amounts, trends
from fundsieve.queries.defaults import YEAR
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


@shown_by("month", "-total_amount")
def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and flag rate per type, with a running count and a rolling rate."""
    return trends.monthly_trend(Warehouse(spark, data_dir).transactions)


def monthly_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and flagged count per type, with each month's total."""
    return trends.compute_monthly_type_trends(Warehouse(spark, data_dir).transactions)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, flagged count and total amount."""
    return trends.compute_monthly_totals(Warehouse(spark, data_dir).transactions)


def monthly_trends_for_year(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return monthly volume, flagged count and total amount for the given year."""
    return trends.monthly_trends_for_year(Warehouse(spark, data_dir).transactions, year)


def monthly_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most flagged transactions and the mean monthly flag rate."""
    return trends.summarize_monthly_flags(monthly_totals(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return an equal-width histogram of amounts below the 99th percentile, by type and flag."""
    return amounts.amount_histogram(Warehouse(spark, data_dir).transactions, bins)


def approx_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount percentiles, per type and overall."""
    return amounts.approx_amount_profile(Warehouse(spark, data_dir).transactions)
