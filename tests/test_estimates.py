"""Tests that sketch-based estimates stay within error bounds and all other outputs are exact."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from math import log

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import rand

from fundsieve.operators.amounts import approx_amount_profile
from fundsieve.operators.exposure import approx_active_customers
from fundsieve.queries import detection, drift, exposure, trends
from fundsieve.sources.tables import SnapshotTable
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.tables import MAX_AMOUNT


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(scope="module")
def transactions(data_dir) -> list[dict]:
    return pq.read_table(data_dir / "bank_transactions.parquet").to_pylist()


def sorted_amounts(rows, **filters) -> list[Decimal]:
    matching_amounts = (
        row["amount_cad"] for row in rows if filters.items() <= row.items()
    )
    return sorted(amount for amount in matching_amounts if amount is not None)


def assert_close_in_rank(estimate, probability: float, sorted_values: list) -> None:
    rank_tolerance = 0.001 * len(sorted_values) + 1
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= probability * len(sorted_values) + rank_tolerance
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= probability * len(sorted_values) - rank_tolerance
    )


def test_amount_profile(spark, data_dir, transactions):
    profile = trends.approx_amount_profile(spark, str(data_dir)).collect()
    assert sum(row.amount_count for row in profile) == 2 * len(
        sorted_amounts(transactions)
    )
    for txn_type, is_total, count, *estimates in profile:
        values = sorted_amounts(
            transactions, **{} if is_total else {"transaction_type": txn_type}
        )
        assert count == len(values)
        for estimate, probability in zip(estimates, (0.5, 0.95, 0.99)):
            assert_close_in_rank(estimate, probability, values)


@pytest.mark.parametrize("amount", [MAX_AMOUNT, -MAX_AMOUNT, MAX_AMOUNT - 5])
def test_percentile_estimates_stay_within_min_and_max(make, amount):
    profile_df = approx_amount_profile(make.transactions({"amount_cad": amount}))
    assert_rows_equal(
        profile_df.select("amount_p50", "amount_p99"), [(amount, amount)] * 2
    )


def test_amount_anomalies(spark, data_dir, transactions, folder):
    summary = detection.approx_amount_anomalies(spark, str(data_dir), folder).collect()
    assert sum(row.amount_count for row in summary) == len(sorted_amounts(transactions))
    for txn_type, _, q1, q3, low_outliers, high_outliers, flagged_outliers in summary:
        values = sorted_amounts(transactions, transaction_type=txn_type)
        flagged_values = sorted_amounts(
            transactions, transaction_type=txn_type, is_flagged=True
        )
        assert_close_in_rank(q1, 0.25, values)
        assert_close_in_rank(q3, 0.75, values)
        lower_fence, upper_fence = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3
        assert low_outliers == sum(value < lower_fence for value in values)
        assert high_outliers == sum(value > upper_fence for value in values)
        assert flagged_outliers == sum(
            not lower_fence <= value <= upper_fence for value in flagged_values
        )
    outliers_df = SnapshotTable(spark, f"{folder}/outliers").read()
    assert outliers_df.count() == sum(
        row.low_outliers + row.high_outliers for row in summary
    )


def test_amount_psi(spark, data_dir, transactions):
    baseline = sorted_amounts(transactions)
    incoming_rows = pq.read_table(data_dir / "incoming_batches.parquet").to_pylist()
    actual = sorted(drift.approx_amount_psi(spark, str(data_dir)).collect())
    edges = [row.lower_edge for row in actual[1:10]]
    for decile, edge in enumerate(edges, start=1):
        assert_close_in_rank(edge, decile / 10, baseline)

    baseline_counts = Counter(bisect_right(edges, value) for value in baseline)
    expected = []
    for batch_id, row_count in Counter(
        row["batch_id"] for row in incoming_rows
    ).items():
        current_counts = Counter(
            bisect_right(edges, value)
            for value in sorted_amounts(incoming_rows, batch_id=batch_id)
        )
        proportions = [
            (
                baseline_counts[n] / len(baseline) or 1e-4,
                current_counts[n] / row_count or 1e-4,
            )
            for n in range(10)
        ]
        psi = sum((c - b) * log(c / b) for b, c in proportions)
        expected += [
            (batch_id, n, edge, baseline_counts[n], current_counts[n], row_count, psi)
            for n, edge in enumerate([None, *edges])
        ]
    assert_rows_equal(actual, expected)


def test_active_customers(spark, data_dir, transactions):
    customer_ids_by_group = defaultdict(list)
    for row in transactions:
        country = row["counterparty_country"]
        txn_date = row["transaction_date"]
        customer_id = row["customer_id"]
        if None not in (country, txn_date, customer_id):
            customer_ids_by_group[country, txn_date.replace(day=1)].append(customer_id)
            customer_ids_by_group[country, None].append(customer_id)
    actual = exposure.approx_active_customers(spark, str(data_dir)).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(ids)) for key, ids in customer_ids_by_group.items()],
    )
    for country, month, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(customer_ids_by_group[country, month])), rel=0.02, abs=1
        )


def test_distinct_customer_estimates_ignore_duplicates_and_row_order(spark):
    transactions_df = spark.range(60_000, numPartitions=1).selectExpr(
        "string(id) AS customer_id",
        "DATE '2024-01-01' + int(id % 40) AS transaction_date",
        "if(id % 20 = 0, 'Peru', 'Canada') AS counterparty_country",
    )
    duplicated_df = transactions_df.union(transactions_df).repartition(7, rand(1))
    assert_rows_equal(
        *(
            approx_active_customers(df).drop("txn_count")
            for df in (transactions_df, duplicated_df)
        )
    )
