"""End-to-end jobs that publish reports and exports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundsieve.jobs import dashboard, export, refresh, report, star_schema, statistics
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import YEAR, resolve_output_folder, resolve_run_date
from fundsieve.sources.warehouse import Warehouse


def aml_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    language: str = "en",
    with_sql: bool = False,
    with_export: bool = False,
    as_of: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the monitoring report in English or French and return its summary metrics."""
    base_tables = Warehouse(spark, data_dir).book
    folder = resolve_output_folder(spark, out_dir)
    summary_df = report.run_report(
        base_tables,
        folder,
        resolve_run_date(as_of),
        datetime.now(UTC),
        language,
        with_sql,
        with_export,
        policy,
    )
    return summary_df.drop("run_at")


def report_summary(
    spark: SparkSession,
    data_dir: str,
    language: str = "en",
    as_of: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the monitoring report's summary metrics without publishing anything."""
    base_tables = Warehouse(spark, data_dir).book
    analyses = report.build_report_analyses(
        base_tables, resolve_run_date(as_of), policy
    )
    return report.build_report_summary(base_tables, analyses, language, policy)


def export_csv_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export the base tables and three analyses as CSV and return the files' control totals."""
    datasets = export.build_export_datasets(Warehouse(spark, data_dir).book, policy)
    return export.compute_control_totals(
        export.export_csv(datasets, resolve_output_folder(spark, out_dir))
    )


def statistical_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    with_export: bool = True,
    with_charts: bool = True,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the statistical report on the CSV export, including the data for its four charts.

    If ``with_export`` is false, the export is skipped and ``data_dir`` must be an existing export.
    """
    folder = resolve_output_folder(spark, out_dir)
    export_folder = data_dir
    if with_export:
        export_folder = f"{folder}/export"
        datasets = export.build_export_datasets(Warehouse(spark, data_dir).book, policy)
        inputs = {name: datasets[name] for name in statistics.INPUT_SCHEMAS}
        export.export_csv(inputs, export_folder)
    return statistics.run_statistics(spark, export_folder, folder, with_charts, policy)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild the dashboard's alert queue metrics and risk scores from its JSON files."""
    assets_df = Warehouse(spark, data_dir).table("json_assets")
    return dashboard.refresh_dashboard(
        assets_df, resolve_output_folder(spark, out_dir), policy
    )


def book_refresh_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh transactions, alerts and scores together and return the scores with tier changes."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    updates_df = warehouse.table("alert_updates")
    tables = refresh.refresh_book(
        warehouse.book,
        warehouse.feed,
        updates_df,
        folder,
        resolve_run_date(as_of),
        policy,
    )
    return tables.scores


def build_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the reporting star schema and return each transaction with its point-in-time tier."""
    base_tables = Warehouse(spark, data_dir).book
    folder = resolve_output_folder(spark, out_dir)
    return star_schema.build_star_schema(
        base_tables, folder, year, policy
    ).fact_transaction
