"""Entry points for the SQL query catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundsieve import catalog
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


def sql_catalog_run(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the first rows of each of the five catalog queries."""
    return catalog.build_overview(Warehouse(spark, data_dir).book, policy=policy)


def run_named_sql(
    spark: SparkSession,
    data_dir: str,
    name: str = "structuring_suspects",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the named catalog query and return all rows."""
    return catalog.run_named_sql(name, Warehouse(spark, data_dir).book, policy)


def preview_named_sql(
    spark: SparkSession,
    data_dir: str,
    name: str = "structuring_suspects",
    rows: int = catalog.PREVIEW_ROWS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the first rows of the named catalog query, with row numbers."""
    return catalog.preview_named_sql(
        name, Warehouse(spark, data_dir).book, rows, policy
    )


@shown_by(*catalog.QUERY_SORT_KEYS["structuring_suspects_basic"])
def structuring_suspects_basic(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return structuring suspects without rounding the mean amount."""
    return run_named_sql(spark, data_dir, "structuring_suspects_basic", policy)


@shown_by(*catalog.QUERY_SORT_KEYS["high_risk_jurisdiction_basic"])
def high_risk_jurisdiction_basic(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return high-risk jurisdiction exposure without the PEP flag or the unflagged count."""
    return run_named_sql(spark, data_dir, "high_risk_jurisdiction_basic", policy)


@shown_by(*catalog.QUERY_SORT_KEYS["alert_aging_basic"])
def alert_aging_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each analyst's alerts by status, without rounding."""
    return run_named_sql(spark, data_dir, "alert_aging_basic")


@shown_by(*catalog.QUERY_SORT_KEYS["pep_exposure_basic"])
def pep_exposure_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return politically exposed customers without the mean amount or the country count."""
    return run_named_sql(spark, data_dir, "pep_exposure_basic")


@shown_by(*catalog.QUERY_SORT_KEYS["monthly_trend_basic"])
def monthly_trend_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend by transaction type without the rolling rate."""
    return run_named_sql(spark, data_dir, "monthly_trend_basic")
