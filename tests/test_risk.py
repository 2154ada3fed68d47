"""Tests for the report and dashboard risk scoring rules, including where they differ."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fundsieve.operators import risk, risk_history
from fundsieve.schemas import RISK_SCORES
from tests.comparison import assert_rows_equal
from tests.tables import day, make_transactions_on_days

FLAGGED = {"is_flagged": True}
OFFSHORE = {"counterparty_country": "Panama"}
ESCALATED_STATUS = {"status": "Escalated to FINTRAC"}

# Customer, transactions, alerts, then the expected (score, tier) for the report and the dashboard.
CASES = {
    "end of a tier": ({}, [OFFSHORE] * 6, [], ("25", "Low"), ("25", "Medium")),
    "exact half": ({}, [FLAGGED] + [{}] * 23, [], ("11.2", "Low"), ("11.3", "Low")),
    "rounded onto a tier end": (
        {},
        [FLAGGED] * 199 + [{}] * 200,
        [],
        ("25", "Low"),
        ("25", "Low"),
    ),
    "capped total": (
        {"risk_rating": "High", "is_pep": True},
        [FLAGGED],
        [ESCALATED_STATUS],
        ("100", "Critical"),
        ("100", "Critical"),
    ),
    "capped escalations": (
        {},
        [],
        [ESCALATED_STATUS] * 5 + [{}],
        ("30", "Medium"),
        ("30", "Medium"),
    ),
    "inactive": (
        {"risk_rating": "Medium", "is_pep": True},
        [],
        [],
        ("60", "High"),
        ("60", "High"),
    ),
    "unknown rating": (
        {"risk_rating": "low", "is_pep": None},
        [],
        [],
        (None, None),
        ("10", "Low"),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_score_and_tier(make, case):
    customer, transactions, alerts, *expected_results = CASES[case]
    book = make.book([customer], transactions, alerts)
    for scorer, (score, tier) in zip(
        (risk.customer_risk_scores, risk.risk_score_breakdown), expected_results
    ):
        assert_rows_equal(
            scorer(book).select(*risk.RISK_RESULT_COLUMNS),
            [(score and Decimal(score), tier)],
        )


def test_scores_match_export_schema(make):
    assert risk.customer_risk_scores(make.book()).schema.toNullable() == RISK_SCORES


@pytest.mark.parametrize(
    ("filters", "customers"),
    [
        ({}, ["C1", "C2", "C3"]),
        ({"tier": "All", "segment": "Retail"}, ["C1", "C3"]),
        ({"tier": "High"}, ["C2"]),
        ({"min_score": 10}, ["C1", "C2"]),
    ],
)
def test_each_risk_filter_is_optional(make, filters, customers):
    book = make.book(
        [
            {"segment": "Retail"},
            {"risk_rating": "High"},
            {"segment": "Retail", "risk_rating": None},
        ]
    )
    result = risk.filter_risk_scores(risk.customer_risk_scores(book), **filters)
    assert sorted(row.customer_id for row in result.collect()) == customers


def test_historical_scores_use_only_records_up_to_as_of_date(make):
    transactions = [
        *make_transactions_on_days(-400, 10, 11, 31, **OFFSHORE),
        {"transaction_date": None, **OFFSHORE},
    ]
    book = make.book([{}], transactions, [{"alert_date": day(20), **ESCALATED_STATUS}])
    result = risk_history.compute_scores_as_of(
        book, [day(30), day(9), day(10), day(20)]
    )
    assert_rows_equal(
        result.select("as_of", "total_txns", "escalations", "composite_risk_score"),
        [
            (day(9), 1, 0, 13),
            (day(10), 2, 0, 16),
            (day(20), 3, 1, 29),
            (day(30), 3, 1, 29),
        ],
    )
