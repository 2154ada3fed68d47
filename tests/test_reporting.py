"""Tests for alert queue metrics, trends, the SQL catalog and screen queries."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from fundsieve import Policy, Warehouse, catalog
from fundsieve.operators import alerts, lookup, paging, trends
from fundsieve.queries import build_query_registry
from tests.comparison import assert_rows_equal
from tests.tables import amounts, day, make_transactions_on_days

FULL_QUERY_NAMES = [name for name in catalog.QUERY_NAMES if not name.endswith("_basic")]


def test_empty_queue_has_zero_rate_and_null_mean(make):
    assert_rows_equal(alerts.alert_kpis(make.alerts()), [(0, 0, None, 0)])


def test_age_band_bounds_are_inclusive(make):
    queue = make.alerts(
        *({"alert_date": day(100 - age)} for age in (-1, 0, 7, 8, 30, 31, 90, 91))
    )
    result = alerts.open_alert_ages(queue, day(100)).select(
        "age_band", "alert_count", "oldest_days"
    )
    assert_rows_equal(
        result,
        [
            ("unknown", 1, None),
            ("0-7", 2, 7),
            ("8-30", 2, 30),
            ("31-90", 2, 90),
            ("91+", 1, 91),
        ],
    )


def test_rolling_flag_rate_skips_missing_months(make):
    rows = [
        {"transaction_date": date(2024, month, 5), "is_flagged": n < flagged_count}
        for month, flagged_count in {1: 1, 2: 2, 6: 6, 7: 10}.items()
        for n in range(10)
    ]
    result = trends.monthly_trend(make.transactions(*rows))
    assert_rows_equal(
        result.select("month", "cumulative_count", "rolling_3m_flag_rate"),
        [
            ("2024-01", 10, 10),
            ("2024-02", 20, 15),
            ("2024-06", 30, 30),
            ("2024-07", 40, 60),
        ],
    )


def test_monthly_summary_breaks_ties_by_earliest_month_and_uses_unweighted_mean(make):
    transactions = make.transactions(
        *make_transactions_on_days(5, 40, is_flagged=True),
        *make_transactions_on_days(40, 40, 40),
    )
    summary = trends.summarize_monthly_flags(
        trends.compute_monthly_totals(transactions)
    )
    assert_rows_equal(summary, [(day(1), 1, Decimal("62.5"))])


@pytest.mark.parametrize("name", FULL_QUERY_NAMES)
def test_catalog_sql_matches_operator(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    sql_result = catalog.run_named_sql(name, Warehouse(spark, data_dir).book)
    operator_result = build_query_registry()[name](spark, data_dir)
    assert sql_result.dtypes == operator_result.dtypes
    assert_rows_equal(sql_result, operator_result)


def test_catalog_sql_applies_policy(make):
    book = make.book([{}], amounts(50, 51, counterparty_country="Côte d'Ivoire"))
    policy = Policy(high_risk_countries=("Côte d'Ivoire",), large_amount=50)
    result = catalog.run_named_sql("high_risk_jurisdiction_basic", book, policy)
    assert_rows_equal(result.select("txn_count", "total_exposure"), [(1, 51)])


def test_catalog_rejects_unknown_query_names(make):
    with pytest.raises(ValueError, match="monthly_trend"):
        catalog.preview_named_sql("../secrets", make.book())


@pytest.mark.parametrize(
    ("filters", "passing"),
    [
        ({}, 4),
        ({"transaction_type": "All", "risk_tier": "All", "flagged_only": False}, 4),
        ({"flagged_only": True}, 1),
        ({"min_amount": 100}, 3),
        ({"transaction_type": "POS"}, 3),
        ({"date_from": day(2), "date_to": day(3)}, 2),
    ],
)
def test_each_transaction_filter_is_optional(make, filters, passing):
    null_row = dict.fromkeys(
        ["transaction_date", "transaction_type", "amount_cad", "is_flagged"]
    )
    transactions = make.transactions(
        *make_transactions_on_days(1, 2),
        *make_transactions_on_days(3, is_flagged=True),
        null_row,
    )
    assert lookup.filter_transactions(transactions, **filters).count() == passing


def test_risk_tier_filter_requires_scores(make):
    with pytest.raises(ValueError, match="scores"):
        lookup.filter_transactions(make.transactions(), risk_tier="High")


def test_lookup_by_id_returns_at_most_one_row(make):
    transactions = make.transactions(
        *amounts(7, None, transaction_id="T", counterparty_country=None)
    )
    detail = lookup.transaction_detail(transactions, "T")
    assert_rows_equal(
        detail.select("amount_cad", "is_high_risk_jurisdiction"), [(None, False)]
    )
    assert lookup.transaction_detail(transactions, "t").isEmpty()
    assert lookup.customer_lookup(make.customers({}, {}), "C2").count() == 1
    assert lookup.customer_lookup(make.customers({}, {}), "C3").isEmpty()


def test_page_size_is_capped(make):
    transactions = make.transactions(*[{}] * 250)
    request = make.table("screen_requests", {"page_no": 2, "page_size": 500})
    last_page = [(f"T{n:05d}",) for n in range(201, 251)]
    assert_rows_equal(
        paging.transaction_page_info(transactions, request), [(1, True, 2, 100, 250, 3)]
    )
    assert_rows_equal(
        paging.page_transactions(transactions, request).select("transaction_id"),
        last_page,
    )
    assert (
        paging.transaction_page(transactions, 2, 500).select("transaction_id").collect()
        == last_page
    )


def test_paginates_within_rows_with_duplicate_ids(make):
    transactions = make.transactions(
        *amounts(*[n % 3 for n in range(3000)], transaction_id="T")
    )
    request = make.table("screen_requests", {"page_no": 333, "page_size": 3})
    result = paging.page_transactions(transactions, request).select(
        "row_no", "amount_cad"
    )
    assert_rows_equal(result, [(1000, 0), (1001, 1), (1002, 1)])


def test_page_info_handles_many_distinct_min_amounts(make):
    requests = make.table(
        "screen_requests", *({"min_amount": n} for n in range(1, 1101))
    )
    page_info = paging.transaction_page_info(
        make.transactions(*amounts(500, 1050, None)), requests
    )
    expected = [(n, (n <= 500) + (n <= 1050)) for n in range(1, 1101)]
    assert_rows_equal(page_info.select("request_id", "total"), expected)


@pytest.mark.parametrize("page", [0, 110, 500])
def test_alert_page_returns_expected_rows_at_any_offset(make, page):
    result = paging.alert_page(
        make.alerts(*[{}] * 12_000), "Under Review", page=page, size=100
    )
    alert_numbers = range(page * 100 + 1, min(page * 100 + 100, 12_000) + 1)
    assert [row.alert_id for row in result.collect()] == [
        f"A{n:05d}" for n in alert_numbers
    ]


@pytest.mark.parametrize("request_", [{"page": -1}, {"size": 0}])
def test_invalid_page_requests_are_rejected(make, request_):
    with pytest.raises(ValueError):
        paging.alert_page(make.alerts(), **request_)


def test_out_of_range_page_still_returns_totals(make):
    for page in (2, 10**6):
        result = paging.transaction_page(make.transactions({}, {}, {}), page, size=2)
        assert_rows_equal(result, [(page, 2, 3, 2, *[None] * 11)])
