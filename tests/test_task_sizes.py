"""Test that the number of rows per task stays bounded as tables grow."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from fundsieve.models import features
from fundsieve.operators.exposure import exposure_cube
from fundsieve.plans import sizes
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.tables import day

ROWS, TASKS = 1200, 12


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the row limit so ``ROWS`` rows need more shuffle partitions than the session default."""
    monkeypatch.setattr(sizes, "_MAX_PARTITION_ROWS", ROWS // TASKS)


def get_fixed_shuffle_partition_counts(df: DataFrame, key: str) -> set[int]:
    """Return the partition counts of shuffles on ``key`` that AQE cannot coalesce."""
    shuffle_pattern = rf"hashpartitioning\({key}#.* (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(shuffle_pattern, get_physical_plan(df))))


def make_transactions_with_duplicate_id() -> list[dict]:
    first = {
        "transaction_date": day(9),
        "transaction_type": "Wire Transfer",
        "amount_cad": 0.25,
    }
    second = {
        "transaction_date": day(3),
        "customer_id": None,
        "is_flagged": True,
        "amount_cad": 8,
    }
    other_rows = [{"customer_id": f"C{n % 100}"} for n in range(ROWS - 2)]
    return [
        {"transaction_id": "T", **first},
        {"transaction_id": "T", **second},
        *other_rows,
    ]


def test_screening_features_are_joined_and_merged_in_bounded_partitions(make):
    transactions = make.transactions(*make_transactions_with_duplicate_id())
    examples = features.screening_examples(
        transactions, make.customers({"is_pep": True})
    )
    assert (
        get_fixed_shuffle_partition_counts(examples, "transaction_id")
        == get_fixed_shuffle_partition_counts(examples, "customer_id")
        == {TASKS}
    )
    assert "Broadcast" not in get_physical_plan(examples)
    result = examples.select(
        "day", "wire", "cash", "politically_exposed", "amount_log2"
    )
    assert_rows_equal(result.filter("transaction_id = 'T'"), [(day(3), 1, 0, 1, 3)])
    assert examples.count() == ROWS - 1


def test_labels_join_transactions_without_broadcast_or_sort(make):
    escalation = {"transaction_id": "T", "status": "Escalated to FINTRAC"}
    book = make.book(
        transactions=make_transactions_with_duplicate_id(), alerts=[escalation] * 2
    )
    examples = features.transaction_examples(book)
    assert get_fixed_shuffle_partition_counts(examples, "transaction_id") == {TASKS}
    assert not re.search("Broadcast|Sort", get_physical_plan(examples))
    assert_rows_equal(
        examples.filter("label").select("transaction_id", "flagged", "wire"),
        [("T", 1, 1)],
    )


def test_alerts_join_transactions_and_customers_in_bounded_partitions(make):
    alerts = [
        {"transaction_id": "T"},
        {"transaction_id": "unknown"},
        *[{}] * (ROWS - 2),
    ]
    book = make.book(transactions=make_transactions_with_duplicate_id(), alerts=alerts)
    examples = features.alert_examples(book)
    assert (
        get_fixed_shuffle_partition_counts(examples, "transaction_id")
        == get_fixed_shuffle_partition_counts(examples, "customer_id")
        == {TASKS}
    )
    assert not re.search("Broadcast|Sort", get_physical_plan(examples))
    assert_rows_equal(
        examples.groupBy("flagged", "wire").count(), [(1, 1, 1), (0, 0, ROWS - 1)]
    )


def test_exposure_cube_shuffles_by_customer_into_bounded_partitions(make):
    transactions = make.transactions(*make_transactions_with_duplicate_id())
    cube = exposure_cube(transactions, make.customers({"segment": "Retail"}))
    assert get_fixed_shuffle_partition_counts(cube, "customer_id") == {TASKS}
    assert "Broadcast" not in get_physical_plan(cube)
    grand_total = (7, None, None, None, ROWS, 100 * (ROWS - 2) + 8.25, 1, 100)
    assert_rows_equal(cube.filter("summed_over = 7"), [grand_total])
