"""Run the data quality gate and monitoring checks on the transactions in a CSV export."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays

from fundsieve.functions.arithmetic import or_zero
from fundsieve.jobs.monitor import run_monitoring
from fundsieve.operators.quality import GATE_ASSERTIONS, validate_dataset
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import combine_summaries
from fundsieve.plans.scratch import temporary_table
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BATCHES, record
from fundsieve.sources.csv_files import read_csv_typed
from fundsieve.sources.outputs import publish

_EXPORT_SCHEMA = record(*(field for field in BATCHES if field.name != "batch_id"))


def read_exported_transactions(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read exported transactions, keeping dates as raw strings so checks can flag invalid ones."""
    return read_csv_typed(spark, export_folder, "transactions", _EXPORT_SCHEMA)


def monitor_export(
    spark: SparkSession,
    export_folder: str,
    expected_rows: int | None,
    baseline_folder: str,
    folder: str,
    run_at: datetime,
    *,
    set_baseline: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate and monitor an export as one batch, save both results and return a one-row summary.

    A quality gate failure is reported but does not fail the job. The files are parsed only once.
    """
    with temporary_table(
        spark, read_exported_transactions(spark, export_folder)
    ) as transactions:
        monitor = partial(run_monitoring, set_baseline=set_baseline, policy=policy)
        validation_df, report_df = run_together(
            spark,
            partial(
                publish, validate_dataset(transactions, expected_rows), f"{folder}/gate"
            ),
            partial(monitor, transactions, baseline_folder, folder, run_at),
        )

    failed_counts = map_from_arrays("checks.check_name", "checks.failed_count")
    # An empty export produces no monitoring report, so failure counts default to zero.
    return combine_summaries(validation_df, report_df).select(
        col("row_count").alias("total_records"),
        "expected_rows",
        *GATE_ASSERTIONS,
        col("released").alias("gate_passed"),
        or_zero("failed_checks").alias("failed_checks"),
        or_zero(failed_counts["valid_dates"]).alias("invalid_dates"),
        or_zero(failed_counts["no_duplicate_txn_ids"]).alias("duplicate_ids"),
        "psi",
        *(or_zero(name).alias(name) for name in ("critical_alerts", "warning_alerts")),
        coalesce("healthy", lit(True)).alias("healthy"),
    )
