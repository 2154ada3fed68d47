"""Alert queue queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs import alert_queue
from fundsieve.operators import alerts, risk, screening
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import resolve_output_folder, resolve_run_date
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse


def derive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one open alert for each flagged transaction in the warehouse."""
    flagged_df = screening.deduplicate_flagged_transactions(
        Warehouse(spark, data_dir).transactions
    )
    return screening.derive_alerts(flagged_df)


def assign_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reassign alerts evenly across analysts."""
    return screening.assign_alerts(Warehouse(spark, data_dir).alerts, policy)


def alert_kpis(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the alert count, escalation rate, mean amount and high-value alert count."""
    return alerts.alert_kpis(Warehouse(spark, data_dir).alerts, policy)


@shown_by("dimension", "-alert_count")
def alert_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by status, by reason and by analyst."""
    return alerts.alert_breakdowns(Warehouse(spark, data_dir).alerts)


@shown_by("assigned_to", "-alert_count")
def alert_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each analyst's alerts by status."""
    return alerts.alert_aging(Warehouse(spark, data_dir).alerts)


def open_alert_ages(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report the age of open alerts for each analyst."""
    return alerts.open_alert_ages(
        Warehouse(spark, data_dir).alerts, resolve_run_date(as_of), policy
    )


@shown_by("queue_position", "assigned_to")
def alert_triage_queue(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank each analyst's open alerts by customer risk."""
    tables = Warehouse(spark, data_dir).book
    return alerts.alert_triage_queue(
        tables.alerts, risk.customer_risk_scores(tables, policy)
    )


def merge_alert_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge status changes and reassignments into a stored copy of the alert queue."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return alert_queue.merge_alert_updates(
        warehouse.alerts, warehouse.table("alert_updates"), folder
    )


def alert_audit_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transaction_id: str | None = None,
) -> DataFrame:
    """Write each alert's status and assignee history; return it, optionally for one transaction."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    history_df = alert_queue.record_alert_history(
        warehouse.alerts, warehouse.table("alert_updates"), folder
    )
    if transaction_id is None:
        return history_df
    return alert_queue.get_transaction_alert_history(spark, folder, transaction_id)
