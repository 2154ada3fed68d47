"""Baseline profiling and drift detection queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from fundsieve.functions.dates import half_year_periods
from fundsieve.jobs import monitor
from fundsieve.jobs.export_monitor import read_exported_transactions, monitor_export
from fundsieve.operators import baseline, drift, stability
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import YEAR, resolve_output_folder
from fundsieve.schemas import MONEY
from fundsieve.sources.csv_files import write_csv
from fundsieve.sources.warehouse import Warehouse


def baseline_set_run(
    spark: SparkSession,
    data_dir: str,
    baseline_dir: str | None = None,
    run_at: datetime | None = None,
    from_export: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate and profile the stored transactions, and save the profile as the baseline.

    With ``from_export``, ``data_dir`` is a CSV export and its transactions are profiled.
    """
    folder = resolve_output_folder(spark, baseline_dir)
    run_at = run_at or datetime.now(UTC)
    warehouse = Warehouse(spark, data_dir)
    transactions_df = (
        read_exported_transactions(spark, data_dir)
        if from_export
        else warehouse.transactions
    )
    monitor.run_monitoring(
        transactions_df, folder, folder, run_at, set_baseline=True, policy=policy
    )
    return (
        monitor.profile_table(spark, folder)
        .read()
        .select("n_records", *baseline.PROFILE_METRICS)
    )


def drift_monitor_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_dir: str | None = None,
    run_at: datetime | None = None,
    from_export: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate each incoming batch, compare it with the saved baseline and report its health.

    If ``baseline_dir`` is not set, a baseline is first computed from the stored transactions and
    saved. With ``from_export``, ``data_dir`` is a CSV export that is treated as a single batch,
    and ``baseline_dir`` is required.
    """
    if from_export and baseline_dir is None:
        raise ValueError("monitoring an export needs the folder of its baseline")
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    batches_df = (
        read_exported_transactions(spark, data_dir)
        if from_export
        else warehouse.batches
    )
    run_at = run_at or datetime.now(UTC)
    if baseline_dir is None:
        baseline_dir = f"{folder}/baseline"
        profile = baseline.compute_baseline(
            warehouse.transactions, run_at, policy=policy
        )
        monitor.save_baseline(profile, baseline_dir)
    return monitor.run_monitoring(
        batches_df, baseline_dir, folder, run_at, policy=policy
    ).select(
        "batch_id",
        "total_records",
        "quality_passed",
        "quality_score",
        "quality_score_compat",
        "critical_alerts",
        "warning_alerts",
        "healthy",
        "baseline_records",
    )


def export_monitor_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the stored and incoming transactions as CSV, then validate and monitor both exports.

    The first export sets the baseline, and the second is compared against it.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    declared_rows = (
        warehouse.table("batch_manifests").groupBy().sum("declared_rows").first()[0]
    )

    def export_and_monitor(
        name: str, df: DataFrame, expected_rows: int | None
    ) -> DataFrame:
        write_csv(df, f"{folder}/{name}/export", "transactions")
        return monitor_export(
            spark,
            f"{folder}/{name}/export",
            expected_rows,
            f"{folder}/baseline",
            f"{folder}/{name}",
            datetime.now(UTC),
            set_baseline=name == "stored",
            policy=policy,
        ).selectExpr(f"'{name}' AS export_name", "*")

    stored_report_df = export_and_monitor(
        "stored", warehouse.transactions, warehouse.transactions.count()
    )
    return stored_report_df.union(
        export_and_monitor(
            "incoming", warehouse.batches.drop("batch_id"), declared_rows
        )
    )


def baseline_amount_sample(
    spark: SparkSession, data_dir: str, rows: int = baseline.SAMPLE_ROWS
) -> DataFrame:
    """Return the baseline's compact amount sample: the first ``rows`` amounts in ID order."""
    return baseline.amount_sample(Warehouse(spark, data_dir).transactions, rows)


def amount_psi(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the Population Stability Index (PSI) of each batch's amounts, with its severity."""
    warehouse = Warehouse(spark, data_dir)
    distribution = stability.compute_exact_distribution(
        warehouse.transactions, "amount_cad", policy
    )
    return stability.compute_amount_psi(warehouse.batches, distribution, policy)


def psi_buckets(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each batch's amount distribution with the baseline, by decile."""
    warehouse = Warehouse(spark, data_dir)
    distribution = stability.compute_exact_distribution(
        warehouse.transactions, "amount_cad", policy
    )
    buckets_df = stability.psi_buckets(
        warehouse.batches, distribution, DecimalType(19, 3)
    )
    return buckets_df.drop("batch_rows", "psi")


def approx_amount_psi(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each batch's amount drift using approximate baseline deciles."""
    warehouse = Warehouse(spark, data_dir)
    distribution = stability.compute_approx_distribution(
        warehouse.transactions, "amount_cad", policy
    )
    buckets_df = stability.psi_buckets(warehouse.batches, distribution, MONEY)
    return buckets_df.drop("baseline_share", "current_share")


def amount_drift_by_type(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute monthly amount drift for each transaction type against its first-half baseline."""
    transactions_df = Warehouse(spark, data_dir).transactions
    return stability.compute_amount_drift_by_type(
        transactions_df, *half_year_periods(year), policy
    )


def distribution_drift_alert(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return an alert with a message for each batch whose amount distribution has drifted."""
    return drift.distribution_drift_alerts(amount_psi(spark, data_dir, policy), policy)


def metric_drift_alerts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return alerts for batches whose flag rate, structuring rate or mean amount has drifted."""
    warehouse = Warehouse(spark, data_dir)
    baseline_metrics = baseline.Baseline.of_metrics(warehouse.transactions)
    return drift.metric_drift_alerts(warehouse.batches, baseline_metrics, policy)


def detect_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return all drift alerts for every batch without saving a baseline or a report."""
    warehouse = Warehouse(spark, data_dir)
    profile = baseline.compute_baseline(
        warehouse.transactions, datetime.now(UTC), policy=policy
    )
    return drift.detect_drift(
        warehouse.batches, baseline.Baseline.from_profile(profile), policy
    )
