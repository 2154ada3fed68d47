"""Factories for small test tables. All customers, transactions and alerts are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fundsieve.sources.warehouse import TABLE_SCHEMAS, Book

MAX_AMOUNT = Decimal("9999999999999999.99")


def day(number: int) -> date:
    """Return the date for a 1-based day of the year 2024."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def make_utc_timestamp(day_number: int, hour: int = 12) -> datetime:
    """Return the UTC timestamp at the given hour on a 1-based day of the year 2024."""
    return datetime(2024, 1, 1, hour, tzinfo=UTC) + timedelta(days=day_number - 1)


def _default_transaction(n: int) -> dict:
    return {
        "transaction_id": f"T{n:05d}",
        "customer_id": "C1",
        "transaction_date": day(1),
        "transaction_type": "POS",
        "amount_cad": 100,
        "counterparty_country": "Canada",
    }


def _default_screened_transaction(n: int) -> dict:
    return {**_default_transaction(n), "is_flagged": False}


# Table name -> factory that builds a default row from its row number.
_DEFAULTS: dict[str, Callable[[int], dict]] = {
    "bank_customers": lambda n: {
        "customer_id": f"C{n}",
        "risk_rating": "Low",
        "is_pep": False,
    },
    "bank_transactions": _default_screened_transaction,
    "aml_alerts": lambda n: {
        "alert_id": f"A{n:05d}",
        "transaction_id": f"T{n:05d}",
        "customer_id": "C1",
        "alert_date": day(1),
        "amount_cad": 100,
        "status": "Under Review",
        "assigned_to": "Analyst A",
    },
    "alert_updates": lambda n: {
        "update_id": n,
        "alert_id": "A00001",
        "changed_at": make_utc_timestamp(n),
    },
    "txn_feed": lambda n: {
        **_default_transaction(n),
        "posted_at": make_utc_timestamp(20),
    },
    "incoming_batches": lambda n: {
        **_default_screened_transaction(n),
        "batch_id": 1,
        "transaction_date": "2025-03-03",
    },
    "batch_manifests": lambda n: {"manifest_id": n, "batch_id": 1, "declared_rows": 1},
    "csv_lines": lambda n: {"line_id": n, "file_name": "a.csv", "line_no": n + 1},
    "json_assets": lambda n: {"asset_id": n, "dataset": "transactions"},
    "customer_transfers": lambda n: {
        "transfer_id": n,
        "transfer_date": day(1),
        "amount_cad": 6000,
    },
    "screen_requests": lambda n: {"request_id": n},
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named warehouse table in Arrow. Each row specifies only overrides of the defaults."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    decimal_cols = {field.name for field in schema if pa.types.is_decimal(field.type)}
    records = [{**_DEFAULTS[name](n), **row} for n, row in enumerate(rows, start=1)]
    for row in records:
        assert set(row) <= set(
            schema.names
        ), f"{name} has no {set(row) - set(schema.names)}"
        row.update(
            {
                key: Decimal(str(row[key]))
                for key in decimal_cols
                if row.get(key) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def write_parquet_file(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows of the named warehouse table to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


class Make:
    """Builds warehouse tables as Spark DataFrames."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def table(self, name: str, *rows: dict) -> DataFrame:
        return self._spark.createDataFrame(
            make_arrow_table(name, rows), TABLE_SCHEMAS[name]
        )

    def customers(self, *rows: dict) -> DataFrame:
        return self.table("bank_customers", *rows)

    def transactions(self, *rows: dict) -> DataFrame:
        return self.table("bank_transactions", *rows)

    def alerts(self, *rows: dict) -> DataFrame:
        return self.table("aml_alerts", *rows)

    def batches(self, *rows: dict) -> DataFrame:
        return self.table("incoming_batches", *rows)

    def book(self, customers=({},), transactions=(), alerts=()) -> Book:
        return Book(
            self.customers(*customers),
            self.transactions(*transactions),
            self.alerts(*alerts),
        )


def amounts(*values, **common_fields) -> list[dict]:
    """Return one row per amount, each with the same common fields."""
    return [{"amount_cad": value, **common_fields} for value in values]


def make_cash_deposits(*values, **common_fields) -> list[dict]:
    """Return one cash deposit row per amount."""
    return amounts(*values, transaction_type="Cash Deposit", **common_fields)


def make_transactions_on_days(*day_numbers: int, **common_fields) -> list[dict]:
    """Return one transaction row per day number."""
    return [
        {"transaction_date": day(day_number), **common_fields}
        for day_number in day_numbers
    ]
