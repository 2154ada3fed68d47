"""Queries that run the streaming jobs on replayed tables until all input is processed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs.latency import measure_alert_latency
from fundsieve.jobs.monitor import save_baseline
from fundsieve.operators.baseline import compute_baseline
from fundsieve.operators.risk import customer_risk_scores
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import resolve_output_folder
from fundsieve.queries.presentation import shown_by
from fundsieve.sources.warehouse import Warehouse
from fundsieve.streaming.alerts import (
    AlertKpiStream,
    AlertStream,
    HighValueStream,
    WorkloadStream,
)
from fundsieve.streaming.detection import StructuringStream, VelocityStream
from fundsieve.streaming.job import StreamJob
from fundsieve.streaming.monitor import MonitorStream
from fundsieve.streaming.risk import RiskScoreStream
from fundsieve.streaming.sources import replay_table


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Raise and assign exactly one alert per flagged transaction as the feed arrives."""
    job = AlertStream(spark, resolve_output_folder(spark, out_dir), policy)
    job.start(_replay_job_input(job, data_dir, "txn_feed")).awaitTermination()
    return job.result()


def stream_high_value_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit an alert with the customer's risk score for each high-value transaction in the feed."""
    job = HighValueStream(spark, resolve_output_folder(spark, out_dir), policy)
    scores_df = customer_risk_scores(Warehouse(spark, data_dir).book, policy)
    job.start(
        _replay_job_input(job, data_dir, "txn_feed"), scores_df
    ).awaitTermination()
    return job.result().drop("delivery")


@shown_by("posted_day")
def alert_latency_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 6,
    pause_seconds: float = 1.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure the latency from a feed file's arrival to its high-value alerts, per day."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    scores_df = customer_risk_scores(warehouse.book, policy)
    return measure_alert_latency(
        warehouse.feed, scores_df, folder, deliveries, pause_seconds, policy
    )


def stream_alert_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the alert queue's four KPIs as alerts arrive."""
    job = AlertKpiStream(spark, resolve_output_folder(spark, out_dir), policy)
    job.start(_replay_job_input(job, data_dir, "aml_alerts")).awaitTermination()
    return job.result()


def stream_alert_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each analyst's workload as alerts change status and assignee."""
    job = WorkloadStream(spark, resolve_output_folder(spark, out_dir))
    alerts_df = Warehouse(spark, data_dir).alerts
    job.start(
        _replay_job_input(job, data_dir, "alert_updates"), alerts_df
    ).awaitTermination()
    return job.result()


def stream_structuring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the list of structuring suspects as the feed arrives."""
    job = StructuringStream(spark, resolve_output_folder(spark, out_dir), policy)
    job.start(_replay_job_input(job, data_dir, "txn_feed")).awaitTermination()
    return job.result()


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect transaction bursts in seven-day windows, allowing rows up to 30 days late."""
    job = VelocityStream(spark, resolve_output_folder(spark, out_dir), policy)
    job.start(_replay_job_input(job, data_dir, "txn_feed")).awaitTermination()
    return job.result()


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rescore customers as their transactions and alerts arrive on two streams."""
    job = RiskScoreStream(spark, resolve_output_folder(spark, out_dir), policy)
    transactions_df = _replay_job_input(job, data_dir, "bank_transactions")
    alerts_df = _replay_job_input(job, data_dir, "aml_alerts")
    job.start(
        transactions_df, alerts_df, Warehouse(spark, data_dir).customers
    ).awaitTermination()
    return job.result()


def stream_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain one data quality and drift report per incoming batch."""
    job = MonitorStream(spark, resolve_output_folder(spark, out_dir), policy)
    transactions_df = Warehouse(spark, data_dir).transactions
    baseline_folder = f"{job.folder}/baseline"
    save_baseline(
        compute_baseline(transactions_df, datetime.now(UTC), policy=policy),
        baseline_folder,
    )
    job.start(
        _replay_job_input(job, data_dir, "incoming_batches"), baseline_folder
    ).awaitTermination()
    return job.result().select(
        "batch_id",
        "total_records",
        "failed_checks",
        "psi",
        "critical_alerts",
        "warning_alerts",
        "healthy",
    )


def _replay_job_input(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return replay_table(Warehouse(job.spark, data_dir), table, f"{job.folder}/replay")
