"""Data quality queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.jobs import release
from fundsieve.jobs.export_monitor import read_exported_transactions
from fundsieve.operators import quality
from fundsieve.queries.defaults import resolve_output_folder, resolve_run_date
from fundsieve.queries.presentation import with_assertions
from fundsieve.sources.warehouse import Warehouse


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no transactions."""
    warehouse = Warehouse(spark, data_dir)
    return quality.inactive_customers(warehouse.customers, warehouse.transactions)


def quality_issues(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the data quality issues in the stored tables, each with a count and a severity."""
    warehouse = Warehouse(spark, data_dir)
    return quality.quality_issues(
        warehouse.customers, warehouse.transactions, resolve_run_date(as_of)
    )


def quality_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the issue count and resulting quality score for the stored tables."""
    return quality.quality_summary(quality_issues(spark, data_dir, as_of))


def batch_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on every incoming batch."""
    return quality.check_results(
        quality.batch_quality(Warehouse(spark, data_dir).batches)
    )


def batch_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming batch's quality score and whether it passed all checks."""
    return quality.batch_quality(Warehouse(spark, data_dir).batches).drop("checks")


def release_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish batches that pass the completeness, positive amount and date checks; hold the rest."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return release.release_batches(
        warehouse.batches, warehouse.table("batch_manifests"), folder
    )


@with_assertions(*quality.GATE_ASSERTIONS)
def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    expected_rows: int | None = None,
    from_export: bool = False,
) -> DataFrame:
    """Run the release gate checks on a whole dataset. In the CLI, a failed check aborts the run.

    The dataset is all incoming batches, or the transactions of a CSV export if ``from_export`` is
    set. For batches, ``expected_rows`` defaults to the total row count in their manifests.
    """
    if from_export:
        if expected_rows is None:
            raise ValueError("gating an export needs its expected number of rows")
        return quality.validate_dataset(
            read_exported_transactions(spark, data_dir), expected_rows
        )
    warehouse = Warehouse(spark, data_dir)
    if expected_rows is None:
        expected_rows = (
            warehouse.table("batch_manifests").agg(F.sum("declared_rows")).scalar()
        )
    return quality.validate_dataset(warehouse.batches, expected_rows)


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between the flagged transactions and the alert queue."""
    warehouse = Warehouse(spark, data_dir)
    return quality.alert_reconciliation(warehouse.transactions, warehouse.alerts)
