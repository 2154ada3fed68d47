"""Exposure reports and regulatory extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs import filings
from fundsieve.operators import exposure
from fundsieve.operators.alerts import apply_changes, latest_changes
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import resolve_output_folder
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.outputs import publish
from fundsieve.sources.warehouse import Warehouse


@shown_by("-total_cad")
def jurisdiction_exposure(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute transaction volume, value and flag rate by counterparty country."""
    return exposure.jurisdiction_exposure(
        Warehouse(spark, data_dir).transactions, policy
    )


@shown_by("-total_exposure_cad", "customer_id")
def high_risk_jurisdiction(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate large transactions by customer and high-risk country."""
    warehouse = Warehouse(spark, data_dir)
    return exposure.high_risk_jurisdiction(
        warehouse.transactions, warehouse.customers, policy
    )


@shown_by("-total_volume_cad", "customer_id")
def pep_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transaction activity of politically exposed persons (PEPs)."""
    warehouse = Warehouse(spark, data_dir)
    return exposure.pep_exposure(warehouse.transactions, warehouse.customers)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts by counterparty country, per month and overall."""
    return exposure.approx_active_customers(Warehouse(spark, data_dir).transactions)


def exposure_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the management reporting cube by month, segment and country, with all subtotals."""
    warehouse = Warehouse(spark, data_dir)
    cube_df = exposure.exposure_cube(warehouse.transactions, warehouse.customers)
    return publish(cube_df, f"{resolve_output_folder(spark, out_dir)}/exposure_cube")


def large_cash_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Extract each reportable cash transaction once, with its customer's profile."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return filings.extract_large_cash(
        warehouse.transactions, warehouse.customers, folder, policy
    )


def suspicious_report_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group escalated alerts into one filing per customer and month, and write to an outbox."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return filings.extract_suspicious_reports(
        warehouse.alerts, warehouse.customers, folder
    )


def filing_amendment_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """File escalations, refile after analyst updates, and reconcile all alerts with the filings."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    filings.file_escalations(warehouse.alerts, warehouse.customers, folder)
    updated_df = materialize(
        apply_changes(
            warehouse.alerts, latest_changes(warehouse.table("alert_updates"))
        )
    )
    return filings.file_escalations(
        updated_df, warehouse.customers, folder, run_no=2
    ).account(updated_df)
