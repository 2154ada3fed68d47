"""Scalability tests for query plans: predicate pushdown, column pruning, shuffles and scans."""

from __future__ import annotations

import re

import pytest

from fundsieve.queries import AREAS, build_query_registry, year_end
from tests.comparison import get_physical_plan, stored_plans

QUERIES = build_query_registry([*AREAS, year_end])

# For each query: a filter that must be pushed down to the scan, and a column that must be pruned.
EXPECTED_SCANS = {
    "detect_structuring": (
        "GreaterThanOrEqual(amount_cad,9500.00)",
        "transaction_date",
    ),
    "rule_hits": ("In(counterparty_country", "channel"),
    "high_risk_jurisdiction": ("GreaterThan(amount_cad,5000.00)", "transaction_id"),
    "smurfing_windows": ("EqualTo(transaction_type,Cash Deposit)", "transaction_id"),
    "monthly_trends_for_year": (
        "LessThanOrEqual(transaction_date,2024-12-31)",
        "customer_id",
    ),
    "filter_transactions": (
        "EqualTo(transaction_type,Wire Transfer)",
        "monthly_income_est",
    ),
    "filter_risk_scores": ("EqualTo(segment,Commercial)", "amount_cad"),
    "risk_tier_history": ("LessThanOrEqual(transaction_date,2024-12-31)", "amount_cad"),
    "structuring_suspects_basic": ("LessThan(amount_cad,10000.00)", "channel"),
    "high_risk_jurisdiction_basic": ("In(counterparty_country", "channel"),
}


def find_plan_lines(plan: str, heading: str) -> list[str]:
    return re.findall(rf"^{heading}: .*$", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_scans_apply_predicate_pushdown_and_column_pruning(spark, data_root, name):
    pushed_filter, pruned_column = EXPECTED_SCANS[name]
    plan = get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert any(pushed_filter in line for line in find_plan_lines(plan, "PushedFilters"))
    assert not any(
        pruned_column in line for line in find_plan_lines(plan, "ReadSchema")
    )


def test_risk_profile_pushes_customer_filter_to_every_scan(spark, data_root):
    profile = QUERIES["customer_risk_profile"](
        spark, str(data_root / "sf0.001"), customer_id="C7"
    )
    scans = find_plan_lines(get_physical_plan(profile), "PushedFilters")
    assert len(scans) == 3
    assert all("EqualTo(customer_id,C7)" in line for line in scans)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flag_transactions", 0),
        ("transaction_monitor_view", 0),
        ("amount_anomalies", 0),
        ("detect_structuring", 1),
        ("velocity_analysis", 2),
        ("customer_risk_scores", 3),
        ("customer_watchlist", 4),
        ("threshold_sweep", 4),
    ],
)
def test_shuffle_count_without_auto_broadcast(unbroadcast, data_root, name, shuffles):
    plan = get_physical_plan(QUERIES[name](unbroadcast, str(data_root / "sf0.001")))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_pep_exposure_applies_semi_join_before_aggregation(unbroadcast, data_root):
    plan = get_physical_plan(
        QUERIES["pep_exposure_basic"](unbroadcast, str(data_root / "sf0.001"))
    )
    assert plan.index("Join type: LeftSemi") < plan.index("partial_sum")


def test_aml_report_scans_transactions_twice(spark, data_root):
    with stored_plans() as plans:
        QUERIES["aml_report_run"](spark, str(data_root / "sf0.001"))
    read_schemas = re.findall(
        r"bank_transactions\.parquet\]\n(?:.+\n)?ReadSchema: (.*)", "".join(plans)
    )
    assert len([schema for schema in read_schemas if schema != "struct<>"]) == 2
