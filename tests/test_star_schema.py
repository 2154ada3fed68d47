"""Tests for the star schema: dimension versions, facts, lineage, and interrupted or invalid builds."""

from __future__ import annotations

import re
from random import Random

import pytest

from fundsieve.errors import VerificationError
from fundsieve.jobs import star_schema
from fundsieve.queries import reports
from fundsieve.queries.sql import get_expected_sql
from tests.comparison import assert_matches_sql, assert_rows_equal, stored_plans
from tests.failures import stopping_at
from tests.tables import Make, day, make_transactions_on_days, write_parquet_file


def test_facts_use_point_in_time_tier_and_only_valid_builds_are_published(
    spark, make, folder, monkeypatch
):
    rows = [
        *make_transactions_on_days(31, is_flagged=True),
        *make_transactions_on_days(32, 60, 400),
        {"transaction_date": None},
    ]
    rows += [
        *make_transactions_on_days(0, customer_id="C2"),
        *make_transactions_on_days(61, transaction_id="T00003"),
    ]
    alerts = [{}, {"transaction_id": "T00001", "status": None}]
    book = make.book([{}, {"risk_rating": None}, {"risk_rating": "High"}], rows, alerts)
    versions, facts, lineage = star_schema.build_star_schema(book, folder, 2024)
    assert_rows_equal(
        versions.drop("segment"),
        [
            ("C1", "Low", day(1), day(32)),
            ("C1", "Medium", day(32), day(61)),
            ("C1", "Low", day(61), None),
            ("C2", None, day(1), None),
            ("C3", "High", day(1), None),
        ],
    )
    assert_rows_equal(
        facts.select("transaction_id", *facts.columns[9:]).drop("segment"),
        [
            ("T00001", 1, 2, False, "Low", day(1)),
            ("T00002", 1, 0, False, "Medium", day(32)),
            ("T00003", 2, 0, False, "Medium", day(32)),
            ("T00004", 1, 0, False, "Low", day(61)),
            ("T00005", 1, 0, False, None, None),
            ("T00006", 1, 0, False, None, None),
        ],
    )
    assert_rows_equal(
        lineage.filter("table = 'fact_transaction'").drop("table"),
        [("bank_transactions", 7, 6), ("aml_alerts", 2, 6), ("dim_customer", 5, 6)],
    )

    with stopping_at("/lineage/", after_writing=True):
        star_schema.build_star_schema(make.book(), folder, 2024)
    with monkeypatch.context() as patcher, pytest.raises(
        VerificationError, match="fitting"
    ):
        versions_with_gap = versions.filter("risk_tier IS DISTINCT FROM 'Medium'")
        patcher.setattr(star_schema, "tier_versions", lambda *_: versions_with_gap)
        star_schema.build_star_schema(book, folder, 2024)
    assert [
        table.count() for table in star_schema.load_last_star_schema(spark, folder)
    ] == [5, 6, 6]
    rebuilt_tables = star_schema.build_star_schema(make.book(), folder, 2024)
    assert [table.count() for table in rebuilt_tables] == [1, 0, 6]


@pytest.mark.parametrize(
    "hot",
    [{}, {"customer_id": ["C2", None], "transaction_id": ["T0", "T1"]}],
    ids=["even", "skewed"],
)
def test_dirty_rows_are_merged_without_shuffle_on_transaction_id(
    unbroadcast, tmp_path, monkeypatch, hot
):
    monkeypatch.setattr(
        star_schema, "hot_keys", lambda _, key: hot.get(key, []), raising=False
    )
    rng = Random(0)
    values_by_column = {
        "transaction_id": [f"T{n}" for n in range(200)] + ["T0"] * 50,
        "customer_id": ["C1", "C2", "C2", "C3", "unknown", "", None],
        "transaction_date": [day(-5), day(31), day(32), day(200), None],
        "amount_cad": [5, 9600, None],
        "is_flagged": [True, False, None],
    }
    rows = [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(400)
    ]
    statuses = ["Escalated to FINTRAC", "Open", None]
    alerts = [
        {"transaction_id": f"T{n % 230}", "status": rng.choice(statuses)}
        for n in range(0, 600, 4)
    ]
    tables = {
        "bank_customers": [{}, {"risk_rating": "Medium"}, {"risk_rating": None}],
        "bank_transactions": rows + rows[:20],
        "aml_alerts": alerts,
    }
    for name, table in tables.items():
        write_parquet_file(tmp_path / f"{name}.parquet", name, table)

    with stored_plans() as plans:
        facts = reports.build_warehouse_run(unbroadcast, str(tmp_path))
    assert_matches_sql(facts, get_expected_sql("build_warehouse_run"), tmp_path)
    (facts_plan,) = (plan for plan in plans if "collect_list" in plan)
    assert not re.search(r"hashpartitioning\(transaction_id#", facts_plan)


@pytest.mark.parametrize("ids", [[], [None, None, "T"]], ids=["no rows", "null ids"])
def test_facts_match_with_and_without_broadcasting_tier_history(
    spark, unbroadcast, ids
):
    def build_facts(session):
        rows = [
            {"transaction_id": txn_id, "customer_id": f"C{n}"}
            for n, txn_id in enumerate(ids, 1)
        ]
        book = Make(session).book(transactions=rows, alerts=[{"transaction_id": None}])
        versions = book.customers.selectExpr(
            "*",
            "'Low' risk_tier",
            "DATE'2024-01-01' tier_since",
            "DATE(NULL) tier_until",
        )
        return star_schema.build_transaction_facts(book, versions)

    broadcast_facts = build_facts(spark)
    shuffled_facts = build_facts(unbroadcast)
    assert shuffled_facts.dtypes == broadcast_facts.dtypes
    assert_rows_equal(shuffled_facts, [tuple(row) for row in broadcast_facts.collect()])
