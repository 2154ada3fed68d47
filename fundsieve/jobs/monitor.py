"""Maintain a baseline profile and monitor incoming batches for quality issues and drift."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from fundsieve.operators.baseline import PROFILE_SCHEMA, Baseline, compute_baseline
from fundsieve.operators.drift import batch_reports
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BIGINT
from fundsieve.sources.tables import SnapshotTable

_LOG = logging.getLogger(__name__)


def profile_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the baseline profile table: a single JSON record matching ``PROFILE_SCHEMA``."""
    return SnapshotTable(spark, f"{folder}/profile", PROFILE_SCHEMA, "json")


def report_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the report table: one row per batch, with its check results and drift alerts."""
    return SnapshotTable(spark, f"{folder}/reports")


def save_baseline(profile: DataFrame, folder: str) -> None:
    """Save a baseline profile, overwriting the previous one."""
    profile_table(profile.sparkSession, folder).replace(profile)


def load_baseline(spark: SparkSession, folder: str) -> Baseline | None:
    """Load the latest baseline, or return None if there is none."""
    table = profile_table(spark, folder)
    if table.exists():
        return Baseline.from_profile(table.read())
    _LOG.warning("there is no baseline in %s: quality is checked, drift is not", folder)
    return None


def run_monitoring(
    batches: DataFrame,
    baseline_folder: str,
    folder: str,
    run_at: datetime,
    *,
    set_baseline: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert a monitoring report for each batch and return this run's reports.

    Rows without a ``batch_id`` are treated as one batch. Quality checks always run, and drift is
    measured only against the stored baseline. With ``set_baseline``, drift detection is skipped and
    the input becomes the new baseline, even if it fails the checks.
    """
    spark = batches.sparkSession
    if batches.isEmpty():
        _LOG.warning("there are no rows to monitor")
    if "batch_id" not in batches.columns:
        # Use explode because Spark would turn a join on a literal key into a cross join.
        batches = batches.withColumn("batch_id", explode(array(lit(0).cast(BIGINT))))

    def upsert_reports() -> DataFrame:
        baseline = None if set_baseline else load_baseline(spark, baseline_folder)
        reports = materialize(batch_reports(batches, baseline, run_at, policy))
        report_table(spark, folder).upsert(reports, ["batch_id"])
        return reports

    def update_baseline() -> None:
        save_baseline(compute_baseline(batches, run_at, policy), baseline_folder)

    return (
        run_together(spark, upsert_reports, update_baseline)[0]
        if set_baseline
        else upsert_reports()
    )
