"""Test batched screen requests against reference SQL that filters and sorts per request."""

from __future__ import annotations

from contextlib import contextmanager
from decimal import Decimal
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fundsieve.plans import range_pages
from fundsieve.queries.screens import page_transactions, transaction_page_info
from fundsieve.queries.sql import get_expected_sql
from tests.comparison import assert_matches_sql, get_physical_plan, stored_plans
from tests.tables import MAX_AMOUNT, day, write_parquet_file

TRANSACTION_TYPES = ["POS", "POS", "ACH", "Cash Deposit", "All", None]


def write_tables(folder, num_transactions: int, num_requests: int) -> str:
    """Write random transactions (about a third share one ID) and requests with varied bounds."""
    rng = Random(num_requests)

    def maybe_null(value):
        return value if rng.random() < 0.7 else None

    def generate_amount():
        typical_amount = Decimal(rng.randint(495_000, 505_000)) / 100
        return rng.choice(
            [*[typical_amount] * 9, 0, -typical_amount, MAX_AMOUNT, -MAX_AMOUNT]
        )

    def generate_transaction():
        return {
            "transaction_id": rng.choice(["T5", *[f"T{rng.randrange(9999)}"] * 2]),
            "transaction_date": maybe_null(day(rng.randint(1, 12))),
            "transaction_type": rng.choice(TRANSACTION_TYPES),
            "amount_cad": maybe_null(generate_amount()),
            "is_flagged": maybe_null(rng.random() < 0.6),
        }

    def generate_request():
        return {
            "date_from": maybe_null(maybe_null(day(rng.randint(0, 7)))),
            "date_to": maybe_null(maybe_null(day(rng.randint(6, 13)))),
            "flagged_only": maybe_null(rng.random() < 0.3),
            "min_amount": maybe_null(generate_amount()),
            "transaction_type": maybe_null(rng.choice([*TRANSACTION_TYPES, "unknown"])),
            "page_no": maybe_null(
                rng.randint(-1, rng.choice([3, 30, num_transactions // 3]))
            ),
            "page_size": rng.randint(0, 4),
        }

    for name, generate_row, num_rows in (
        ("bank_transactions", generate_transaction, num_transactions),
        ("screen_requests", generate_request, num_requests),
    ):
        write_parquet_file(
            folder / f"{name}.parquet", name, [generate_row() for _ in range(num_rows)]
        )
    return str(folder)


@contextmanager
def columns_fetched():
    """Record the names of all columns collected to the driver within the context."""
    column_names = set()

    def track_columns(action):
        def wrapper(df, *args):
            column_names.update(df.columns)
            return action(df, *args)

        return wrapper

    actions = ("collect", "toArrow", "toPandas", "toLocalIterator")
    with patch.multiple(
        DataFrame, **{name: track_columns(getattr(DataFrame, name)) for name in actions}
    ):
        yield column_names


@pytest.mark.parametrize(
    "query, scans", [(transaction_page_info, 1), (page_transactions, 2)]
)
@pytest.mark.parametrize("requests", [30, 10_000])
def test_scan_count_is_independent_of_request_count(
    spark, tmp_path, query, scans, requests
):
    folder = write_tables(tmp_path, 600, requests)
    with stored_plans() as plans, columns_fetched() as collected_columns:
        result = query(spark, folder)
    assert (
        "".join([*plans, get_physical_plan(result)]).count("bank_transactions.parquet]")
        == scans
    )
    assert collected_columns <= {"transaction_id"}
    assert_matches_sql(result, get_expected_sql(query.__name__), folder)


def test_pagination_splits_oversized_slices_into_small_blocks(
    unbroadcast, tmp_path, monkeypatch
):
    for name, value in {"SORTED_ROWS": 50, "_MAX_SLICES": 6, "_FAN_OUT": 8}.items():
        monkeypatch.setattr(range_pages, name, value)
    folder = write_tables(tmp_path, 3000, 200)
    with patch.object(range_pages, "_claims", wraps=range_pages._claims) as claims_spy:
        pages = page_transactions(unbroadcast, folder)
    assert claims_spy.call_count == 3
    assert_matches_sql(pages, get_expected_sql("page_transactions"), folder)
