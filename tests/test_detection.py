"""Boundary tests for the detectors, with hand-calculated expected results."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundsieve import Policy
from fundsieve.functions.rules import Rule, screening_rules
from fundsieve.operators import screening, structuring, velocity
from fundsieve.operators.amounts import amount_histogram, cash_amount_bands
from fundsieve.operators.layering import rapid_movement
from fundsieve.operators.outliers import amount_anomalies
from tests.comparison import assert_rows_equal
from tests.tables import (
    MAX_AMOUNT,
    amounts,
    make_cash_deposits,
    day,
    make_transactions_on_days,
)


def make_wire_transfers(*values, **common_fields) -> list[dict]:
    return amounts(*values, transaction_type="Wire Transfer", **common_fields)


def test_rules_apply_in_order_of_precedence(make):
    panama_fields = {"counterparty_country": "Panama"}
    transactions_df = make.transactions(
        *make_cash_deposits(10000, **panama_fields),
        *make_wire_transfers(9500, 5000.01, 5000, None, **panama_fields),
    )
    assert screening.flag_transactions(transactions_df).select(
        "is_flagged", "flag_reason"
    ).collect() == [
        (True, "ROUND_AMOUNT_CASH"),
        (True, "STRUCTURING"),
        (True, "HIGH_RISK_JURISDICTION"),
        (False, None),
        (False, None),
    ]


def test_custom_rule_can_take_precedence(make):
    rules = [Rule("ATM_USE", col("channel") == "ATM"), *screening_rules()]
    transactions_df = make.transactions(
        *make_cash_deposits(9500, channel="ATM"), *make_cash_deposits(9500)
    )
    flagged_df = screening.flag_transactions(transactions_df, rules=rules)
    assert_rows_equal(
        flagged_df.select("flag_reason"), [("ATM_USE",), ("STRUCTURING",)]
    )


def test_alerts_are_distributed_evenly_across_analysts(make):
    alerts_df = screening.derive_alerts(
        make.transactions(*[{"is_flagged": True}] * 1200)
    )
    counts = dict(
        screening.assign_alerts(alerts_df).groupBy("assigned_to").count().collect()
    )
    assert sorted(counts) == ["Analyst A", "Analyst B", "Analyst C"]
    assert all(350 < count < 450 for count in counts.values())


def test_structuring_counts_only_cash_inside_the_band(make):
    transactions_df = make.transactions(
        *make_cash_deposits(9499.99, 9500, 9999.99, 10000),
        *make_wire_transfers(9700),
        *make_cash_deposits(9600, customer_id="once"),
        *make_cash_deposits(9600, 9600, customer_id=None),
    )
    assert_rows_equal(
        structuring.detect_structuring(transactions_df),
        [("C1", 2, Decimal("19499.99"), 9750)],
    )


def test_structuring_uses_policy_thresholds(make):
    policy = Policy(
        reporting_threshold=3000, structuring_band=100, structuring_min_hits=1
    )
    result_df = structuring.detect_structuring(
        make.transactions(*make_cash_deposits(2899, 2900, 3000, 9600)), policy
    )
    assert_rows_equal(result_df, [("C1", 1, 2900, 2900)])


def test_weekly_or_undated_deposits_are_not_clustered(make):
    in_band_deposit = make_cash_deposits(9600)[0]
    transactions_df = make.transactions(
        *make_transactions_on_days(1, 8, 15, customer_id="C1", **in_band_deposit),
        *make_transactions_on_days(1, 7, customer_id="C2", **in_band_deposit),
        *make_cash_deposits(9600, 9600, customer_id="C3", transaction_date=None),
    )
    customers_df = make.customers(
        {"monthly_income_est": 9600}, {"monthly_income_est": 0}, {}
    )
    result_df = structuring.enrich_structuring_suspects(transactions_df, customers_df)
    assert_rows_equal(
        result_df.select(
            "customer_id", "max_in_7_days", "clustered", "income_multiple"
        ),
        [("C1", 1, False, 3.0), ("C2", 2, True, None), ("C3", 0, False, None)],
    )


def test_smurfing_sums_sub_threshold_deposits_over_seven_day_window(make):
    transactions_df = make.transactions(
        *make_transactions_on_days(1, 7, 14, **make_cash_deposits(5000)[0]),
        *make_transactions_on_days(14, **make_cash_deposits(10000)[0]),
    )
    assert_rows_equal(
        structuring.smurfing_windows(transactions_df), [("C1", day(7), 2, 10000, 5000)]
    )


def test_rolling_count_increments_for_each_same_day_transaction(make):
    counts_df = velocity.compute_rolling_txn_count(
        make.transactions(*make_transactions_on_days(1, 1, 7, 7, 8))
    )
    expected = zip(map(day, (1, 1, 7, 7, 8)), (1, 2, 3, 4, 3))
    assert_rows_equal(counts_df.drop("customer_id"), expected)


def test_rolling_count_has_no_gaps_or_duplicates_on_high_volume_day(make):
    counts_df = velocity.compute_rolling_txn_count(
        make.transactions(*make_transactions_on_days(1, *[2] * 2500))
    )
    assert_rows_equal(counts_df.select("rolling_count"), [(n,) for n in range(1, 2502)])


def test_velocity_counts_transactions_and_not_days(make):
    assert_rows_equal(
        velocity.velocity_analysis(
            make.transactions(*make_transactions_on_days(*[3] * 6))
        ),
        [("C1", 6, 2)],
    )


@pytest.mark.parametrize(("window_days", "minimum"), [(1, 2), (7, 5), (30, 12)])
def test_velocity_matches_pandas_time_based_rolling_count(make, window_days, minimum):
    days = sorted(Random(window_days).choices(range(-20, 120), k=70))
    rolling_counts = (
        pd.Series(1, pd.to_datetime([day(n) for n in days]))
        .rolling(f"{window_days}D")
        .count()
    )
    policy = Policy(window_days=window_days, velocity_min_count=minimum)
    result_df = velocity.velocity_analysis(
        make.transactions(*make_transactions_on_days(*days)), policy
    )
    assert_rows_equal(
        result_df, [("C1", rolling_counts.max(), (rolling_counts >= minimum).sum())]
    )


def test_burst_windows_can_start_on_days_without_transactions(make):
    result_df = velocity.find_burst_windows(
        make.transactions(*make_transactions_on_days(10, 10, 12, 14, 14))
    )
    assert_rows_equal(
        result_df, [("C1", day(start), day(start + 6), 5) for start in (8, 9, 10)]
    )


def test_rapid_movement_uses_only_latest_deposit_day(make):
    transactions_df = make.transactions(
        *make_cash_deposits(4000, 6000, transaction_date=day(1)),
        *make_wire_transfers(8999.99, 9000, 10000, 10000.01, transaction_date=day(7)),
        *make_wire_transfers(9500, transaction_date=day(8)),
        *make_cash_deposits(10000, transaction_date=day(20)),
        *make_cash_deposits(1, transaction_date=day(21)),
        *make_wire_transfers(9500, transaction_date=day(22)),
    )
    result_df = rapid_movement(transactions_df).select(
        "amount_cad", "deposit_total", "days_held"
    )
    assert_rows_equal(result_df, [(9000, 10000, 6), (10000, 10000, 6)])


def test_amount_equal_to_iqr_fence_is_not_an_outlier(make):
    transactions_df = make.transactions(
        *amounts(1, 100, 101, 102, 103, 104, 105, 117, 118, transaction_type=None)
    )
    assert_rows_equal(
        amount_anomalies(transactions_df).select("amount_cad"), [(1,), (118,)]
    )


def test_no_outliers_when_iqr_fences_exceed_max_amount(make):
    transactions_df = make.transactions(*amounts(*[-MAX_AMOUNT, MAX_AMOUNT] * 3))
    assert amount_anomalies(transactions_df).isEmpty()


def test_cash_band_edges(make):
    bands_df = cash_amount_bands(
        make.transactions(
            *make_cash_deposits(-1, 9500, 10000, 25000, None), *make_wire_transfers(1)
        )
    )
    assert_rows_equal(
        bands_df,
        [
            ("< $1K", 1, -1, False),
            ("$9.5K–$9.999K ⚠", 1, 9500, True),
            ("= $10K (Threshold)", 1, 10000, False),
            ("> $25K", 2, 25000, False),
        ],
    )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 1.99, 2, 100, 10**6], [(1, 0, 2, 2), (2, 2, 4, 1), (50, 98, 100, 1)]),
        ([5, 5, 9], [(1, 5, 5, 2)]),
        ([5, 5], []),
    ],
)
def test_histogram_bins(make, values, bins):
    histogram_df = amount_histogram(make.transactions(*amounts(*values)))
    assert_rows_equal(
        histogram_df.select("bin", "bin_low", "bin_high", "txn_count"), bins
    )


def test_histogram_handles_full_amount_range(make):
    values = [-MAX_AMOUNT, 0, MAX_AMOUNT - 1, MAX_AMOUNT]
    histogram_df = amount_histogram(make.transactions(*amounts(*values)))
    assert_rows_equal(histogram_df.select("bin"), [(1,), (26,), (50,)])
    assert_rows_equal(
        histogram_df.agg(F.min("bin_low"), F.max("bin_high")), [(values[0], values[2])]
    )
