"""Data ingestion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundsieve.jobs import csv_load, export, feed
from fundsieve.plans.frames import spread
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.queries.defaults import resolve_output_folder
from fundsieve.schemas import CUSTOMERS
from fundsieve.sources import csv_files, json_files
from fundsieve.sources.outputs import publish
from fundsieve.sources.warehouse import Warehouse


def load_transaction_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and load raw CSV lines, quarantining invalid and duplicate records."""
    lines_df = Warehouse(spark, data_dir).table("csv_lines")
    return csv_load.load_transaction_lines(
        lines_df, resolve_output_folder(spark, out_dir)
    )


def read_csv_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the transactions as CSV and read them back with an explicit schema."""
    datasets = {"transactions": Warehouse(spark, data_dir).transactions}
    return export.export_csv(datasets, resolve_output_folder(spark, out_dir))[
        "transactions"
    ]


def read_csv_inferred(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the customers as CSV and read them back with schema inference."""
    folder = resolve_output_folder(spark, out_dir)
    csv_files.write_csv(Warehouse(spark, data_dir).customers, folder, "customers")
    return csv_files.read_csv_inferred(spark, folder, "customers", CUSTOMERS)


def read_json_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse JSON transaction files into typed rows and publish unparseable files as rejects."""
    assets_df = Warehouse(spark, data_dir).table("json_assets")
    transaction_assets_df = spread(
        assets_df.filter(col("dataset") == "transactions"), "asset_id"
    )
    parsed_df = materialize(
        json_files.parse_assets(transaction_assets_df, ["transactions"])
    )
    publish(
        json_files.rejected_assets(parsed_df),
        f"{resolve_output_folder(spark, out_dir)}/rejected_assets",
    )
    return json_files.get_asset_records(parsed_df, "transactions")


def screen_feed_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Screen the feed, create one alert per hit and distribute the alerts across analysts."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return feed.screen_feed_to_alerts(warehouse.feed, folder, policy)


def upsert_feed_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Screen the feed and upsert it into a stored copy of the transactions."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    return feed.upsert_feed(warehouse.transactions, warehouse.feed, folder, policy)
