"""Readers for the bank's Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundsieve import schemas
from fundsieve.errors import InputError
from fundsieve.sources.filesystem import Folder

TABLE_SCHEMAS = {
    "bank_customers": schemas.CUSTOMERS,
    "bank_transactions": schemas.TRANSACTIONS,
    "aml_alerts": schemas.ALERTS,
    "alert_updates": schemas.ALERT_UPDATES,
    "txn_feed": schemas.FEED,
    "incoming_batches": schemas.BATCHES,
    "batch_manifests": schemas.MANIFESTS,
    "csv_lines": schemas.CSV_LINES,
    "json_assets": schemas.JSON_ASSETS,
    "customer_transfers": schemas.TRANSFERS,
    "screen_requests": schemas.SCREEN_REQUESTS,
}


class Book(NamedTuple):
    """The three base tables that describe one book of business."""

    customers: DataFrame
    transactions: DataFrame
    alerts: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """A directory in which each table is a Parquet file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        path = self.path(name)
        if not Folder(self.spark, path).exists():
            raise InputError(f"table {name} was not found at {path}")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    @property
    def customers(self) -> DataFrame:
        """The customer master, one row per customer."""
        return self.table("bank_customers")

    @property
    def transactions(self) -> DataFrame:
        """The stored transactions, with the flags set by the source system."""
        return self.table("bank_transactions")

    @property
    def alerts(self) -> DataFrame:
        """The alert queue, one row per alert."""
        return self.table("aml_alerts")

    @property
    def book(self) -> Book:
        """The base tables: customers, transactions and alerts."""
        return Book(self.customers, self.transactions, self.alerts)

    @property
    def feed(self) -> DataFrame:
        """Unscreened transactions, delivered at least once."""
        return self.table("txn_feed")

    @property
    def batches(self) -> DataFrame:
        """Screened transaction batches awaiting quality and drift checks."""
        return self.table("incoming_batches")

    @property
    def transfers(self) -> DataFrame:
        """Transfers between the bank's own customers, delivered at least once."""
        return self.table("customer_transfers")
