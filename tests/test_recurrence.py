"""Test recurring payment detection against hand-written cases and a pairwise SQL reference."""

from __future__ import annotations

import re
from decimal import Decimal
from random import Random

import pytest

from fundsieve.operators import recurrence
from fundsieve.operators.recurrence import recurring_payments
from fundsieve.plans import sizes
from fundsieve.queries import detection
from fundsieve.queries.sql import get_expected_sql
from tests.comparison import assert_matches_sql, assert_rows_equal, stored_plans
from tests.tables import day, make_transactions_on_days, write_parquet_file


def make_payments(customer_id: str, *payments: tuple, **overrides) -> list[dict]:
    return [
        make_transactions_on_days(
            n, customer_id=customer_id, amount_cad=a, **overrides
        )[0]
        for n, a in payments
    ]


def test_series_handle_merging_amount_drift_and_cadence_breaks(make):
    transactions = make.transactions(
        *make_payments(
            "payroll",
            *((7 * n, 9600) for n in range(300)),
            transaction_type="Cash Deposit",
        ),
        *make_payments(
            "merging",
            (1, 95),
            (1, 105),
            (4, 500),
            (8, 100),
            (8, 100),
            (16, 90),
            (16, 110),
        ),
        *make_payments(
            "drifting", (1, 100), (29, 110), (60, 121), (74, 121), (88, 133.11)
        ),
        *make_payments(
            "interrupted", (1, 100), (8, 100), (10, 100), (15, 100), (22, 100)
        ),
    )
    assert_rows_equal(
        recurring_payments(transactions).drop("transaction_type"),
        [
            ("payroll", day(0), 9600, "weekly", day(7 * 299), 300, 300 * 9600, 300),
            ("merging", day(1), 95, "weekly", day(16), 3, 285, 0),
            ("merging", day(1), 105, "weekly", day(16), 3, 295, 0),
            ("drifting", day(1), 100, "monthly", day(60), 3, 331, 0),
        ],
    )


def test_many_same_day_payments_match_reference_sql(unbroadcast, tmp_path):
    rng = Random(0)

    def make_random_payment() -> tuple:
        day_number = 7 * rng.randrange(14) + (rng.random() < 0.03)
        return day_number, Decimal(round(1.04 ** rng.uniform(0, 150))) / 100

    counts = {"busy": 2000, "steady": 300, "rare": 80}
    rows = [
        row
        for customer, n in counts.items()
        for _ in range(n)
        for row in make_payments(customer, make_random_payment())
    ]
    write_parquet_file(
        tmp_path / "bank_transactions.parquet", "bank_transactions", rows
    )
    actual = detection.recurring_payments(unbroadcast, str(tmp_path))
    assert_matches_sql(actual, get_expected_sql("recurring_payments"), tmp_path)
    assert actual.count() > 300


@pytest.mark.parametrize("busy", [[], ["A"]], ids=["even", "skewed"])
def test_edge_case_rows_match_reference_sql_with_one_shuffle_sized_to_input(
    unbroadcast, tmp_path, monkeypatch, busy
):
    monkeypatch.setattr(recurrence, "hot_keys", lambda *_: busy, raising=False)
    monkeypatch.setattr(sizes, "_MAX_PARTITION_ROWS", 1000)
    rng = Random(1)
    choices = {
        "customer_id": ["A"] * 12 + ["B"] * 4 + ["", None],
        "transaction_type": ["Cash Deposit"] * 8 + ["Wire Transfer", None],
        "transaction_date": [day(7 * n) for n in range(14)]
        + [day(30), day(122), day(153), None],
        "amount_cad": [round(9999 / 1.03**n, 2) for n in range(200)]
        + [0, -9600, None] * 3,
    }
    rows = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(2500)
    ]
    write_parquet_file(
        tmp_path / "bank_transactions.parquet", "bank_transactions", rows + rows[:500]
    )

    with stored_plans() as plans:
        actual = detection.recurring_payments(unbroadcast, str(tmp_path))
    assert_matches_sql(actual, get_expected_sql("recurring_payments"), tmp_path)
    (window_plan,) = (
        plan for plan in plans if "bank_transactions" in plan and "Window" in plan
    )
    assert re.findall(r"hashpartitioning\(.* (\d+)\),", window_plan) == ["9"]


def test_shuffles_only_candidate_successors_and_omits_band_column(make, monkeypatch):
    original_steps = recurrence._steps
    candidate_amounts = []

    def record_candidates(payments, due):
        candidate_amounts.extend(row.amount_cad for row in payments.collect())
        return original_steps(payments, due)

    monkeypatch.setattr(recurrence, "_steps", record_candidates)
    monthly = make_payments(
        "A", (1, 100), (32, 101), (32, 101), (63, 102), (40, None), (95, 103)
    )
    transactions = make.transactions(*monthly, *make_payments(None, (1, 100), (8, 100)))
    with stored_plans() as plans:
        actual = recurring_payments(transactions).drop("transaction_type")
    assert_rows_equal(actual, [("A", day(1), 100, "monthly", day(63), 3, 303, 0)])
    assert sorted(candidate_amounts) == [101, 102]
    window_plan = next(plan for plan in plans if "Window" in plan)
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput .*: (.*)\nArguments: hashpartitioning", window_plan
    )
    assert "amount_cad#" in shuffled_columns and "band#" not in shuffled_columns


def test_returns_no_series_without_valid_payments(make):
    assert recurring_payments(make.transactions()).collect() == []
    assert (
        recurring_payments(
            make.transactions(*make_payments(None, (1, 5), (8, 5), (15, 5)))
        ).count()
        == 0
    )
