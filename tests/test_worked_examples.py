"""Test operators against hand-calculated results, covering boundary values and nulls."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import log

from fundsieve.functions.dates import half_year_periods, month_ends
from fundsieve.operators import (
    alerts,
    drift,
    exposure,
    lookup,
    outliers,
    paging,
    quality,
    risk,
    risk_history,
    screening,
    stability,
    trends,
    tuning,
)
from fundsieve.operators.amounts import cash_amount_bands, structuring_zone_count
from fundsieve.operators.baseline import Baseline, compute_baseline
from tests.comparison import assert_rows_equal
from tests.tables import (
    amounts,
    make_cash_deposits,
    day,
    make_utc_timestamp,
    make_transactions_on_days,
)

ESCALATED_STATUS = {"status": "Escalated to FINTRAC"}
CLOSED_STATUS = {"status": "Closed - No Action"}
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def scores(spark, *values):
    rows = [
        (f"C{n}", value and Decimal(value)) for n, value in enumerate(values, start=1)
    ]
    return spark.createDataFrame(
        rows, "customer_id string, composite_risk_score decimal(4,1)"
    )


def test_rule_hits_include_all_matching_rules(make):
    transactions_df = make.transactions(
        *amounts(8999.99, 9000, 10000, None),
        *make_cash_deposits(5000, 10000, counterparty_country="Panama"),
        *amounts(9999.99, transaction_type=None, counterparty_country=None),
    )
    assert_rows_equal(
        screening.rule_hits(transactions_df).drop("transaction_id", "customer_id"),
        [
            (9000, True, False, False),
            (5000, False, True, False),
            (10000, False, True, True),
            (Decimal("9999.99"), True, False, False),
        ],
    )


def test_duplicate_transaction_id_produces_one_alert(make):
    transactions_df = make.transactions(
        *amounts(30, 20, 20, transaction_id="T", is_flagged=True),
        *amounts(10, transaction_id="T", is_flagged=False),
        *amounts(5, None, transaction_id="U", is_flagged=True),
        {"is_flagged": None},
    )
    alerts_df = screening.derive_alerts(
        screening.deduplicate_flagged_transactions(transactions_df)
    )
    assert_rows_equal(
        alerts_df.select("alert_id", "amount_cad"), [("ALT-T", 20), ("ALT-U", None)]
    )


def test_watchlist_requires_two_patterns(make):
    book = make.book(
        [{"risk_rating": None, "is_pep": None}, {}],
        [
            *make_cash_deposits(9500, 9999.99, transaction_date=None),
            *make_transactions_on_days(1, 1, 1, 1, 7),
            *make_transactions_on_days(1, 1, 1, 8, customer_id="C2"),
            *make_cash_deposits(5000, customer_id="C2", counterparty_country="Panama"),
            *make_cash_deposits(
                10000, customer_id="unknown", counterparty_country="Panama"
            ),
        ],
        [ESCALATED_STATUS, {"status": None}],
    )
    assert_rows_equal(
        tuning.customer_watchlist(book),
        [("C1", None, None, True, True, False, False, 2, 2, 1)],
    )


def test_backtest_counts_each_row_once_and_prioritizes_escalations(make):
    transactions_df = make.transactions(
        *amounts(9000, 9000, transaction_id="both", is_flagged=True),
        *amounts(9999.99, transaction_id="closed", is_flagged=None),
        *amounts(None, transaction_id="open"),
    )
    alerts_df = make.alerts(
        {"transaction_id": "both", **ESCALATED_STATUS},
        {"transaction_id": "both", **CLOSED_STATUS},
        {"transaction_id": "closed", **CLOSED_STATUS},
        {"transaction_id": "open"},
    )
    assert_rows_equal(
        tuning.backtest_rules(transactions_df, alerts_df),
        [("STRUCTURING", 3, 2, 1, 2, 1, 2 / 3), ("NONE", 1, 0, 1, 0, 0, None)],
    )


def test_threshold_sweep_flags_customers_at_each_setting_boundary(make):
    transactions_df = make.transactions(
        *make_cash_deposits(9750, 9500, 9000, 10000, None, transaction_date=None),
        *make_transactions_on_days(1, 1, 1, 1, 7, customer_id="C2"),
        *make_cash_deposits(*[9900] * 6, customer_id=None),
    )
    sweep_rows = tuning.threshold_sweep(
        transactions_df, make.alerts(ESCALATED_STATUS, ESCALATED_STATUS)
    ).collect()
    assert len(sweep_rows) == 18
    assert_rows_equal(
        [row for row in sweep_rows if row.raised_customers],
        [
            ("structuring", 500, 2, 1, 1),
            ("structuring", 1000, 2, 1, 1),
            ("structuring", 1000, 3, 1, 1),
            ("velocity", 7, 5, 1, 0),
            ("velocity", 14, 5, 1, 0),
        ],
    )


def test_jurisdiction_exposure_rounds_half_away_from_zero(make):
    transactions_df = make.transactions(
        *amounts(-0.01, counterparty_country="Panama", is_flagged=True),
        *amounts(0, *[None] * 14, counterparty_country="Panama", is_flagged=None),
        *amounts(None, counterparty_country="panama"),
        {"counterparty_country": None},
    )
    cent = Decimal("0.01")
    assert_rows_equal(
        exposure.jurisdiction_exposure(transactions_df),
        [
            ("Panama", 16, -cent, -cent, 1, True, Decimal("6.3")),
            ("panama", 1, 0, None, 0, False, 0),
        ],
    )


def test_exposure_cube_separates_subtotals_from_nulls_and_counts_distinct_customers(
    make,
):
    transactions_df = make.transactions(
        *make_transactions_on_days(31, 32, is_flagged=True),
        *amounts(
            None, customer_id=None, transaction_date=None, counterparty_country=None
        ),
    )
    monthly_metrics = (1, 100, 1, 1)
    subtotal_metrics = (2, 200, 2, 1)
    null_key_metrics = (1, None, 0, 0)
    dims_by_grouping_id = {
        0: ("Retail", "Canada"),
        1: ("Retail", None),
        2: (None, "Canada"),
        3: (None, None),
    }
    assert_rows_equal(
        exposure.exposure_cube(transactions_df, make.customers({"segment": "Retail"})),
        [
            *(
                (n, month, *dims_by_grouping_id[n], *monthly_metrics)
                for n in dims_by_grouping_id
                for month in (JANUARY, FEBRUARY)
            ),
            *(
                (4 + n, None, *dims_by_grouping_id[n], *subtotal_metrics)
                for n in (0, 1, 2)
            ),
            *((n, None, None, None, *null_key_metrics) for n in range(7)),
            (7, None, None, None, 3, 200, 2, 1),
        ],
    )


def test_alert_breakdowns_are_case_sensitive_and_skip_nulls(make):
    alerts_df = make.alerts(
        {}, {"status": "under review", "flag_reason": ""}, {"assigned_to": None}
    )
    assert_rows_equal(
        alerts.alert_breakdowns(alerts_df),
        [
            ("status", "Under Review", 2),
            ("status", "under review", 1),
            ("flag_reason", "", 1),
            ("assigned_to", "Analyst A", 2),
        ],
    )


def test_triage_queue_sorts_by_score_then_amount_then_id_with_nulls_last(spark, make):
    alerts_df = make.alerts(
        {"customer_id": None, "amount_cad": 999},
        {"amount_cad": None},
        {},
        {},
        {"customer_id": "C2", "amount_cad": 1},
        {"assigned_to": None},
        CLOSED_STATUS,
    )
    queue_df = alerts.alert_triage_queue(alerts_df, scores(spark, "10.0", "10.1"))
    alert_positions = sorted(queue_df.select("alert_id", "queue_position").collect())
    assert [position for _, position in alert_positions] == [5, 4, 2, 3, 1, 1]


def test_monthly_trends_distinguish_null_type_from_monthly_total(make):
    transactions_df = make.transactions(
        *make_transactions_on_days(31, is_flagged=True),
        *amounts(None, transaction_type=None, is_flagged=None),
        {"transaction_date": None},
    )
    assert_rows_equal(
        trends.compute_monthly_type_trends(transactions_df),
        [
            (JANUARY, "POS", False, 1, 100, 1, 1.0),
            (JANUARY, None, False, 1, None, 0, 0.0),
            (JANUARY, None, True, 2, 100, 1, 0.5),
            (None, "POS", False, 1, 100, 0, 0.0),
            (None, None, True, 1, 100, 0, 0.0),
        ],
    )


def test_monthly_totals_include_first_and_last_day_of_year(make):
    transactions_df = make.transactions(
        *make_transactions_on_days(0, 1, 367, is_flagged=True),
        *make_transactions_on_days(1, 366, is_flagged=None, amount_cad=None),
        {"transaction_date": None},
    )
    assert_rows_equal(
        trends.monthly_trends_for_year(transactions_df, 2024),
        [(JANUARY, 2, 1, 0.5, 100), (date(2024, 12, 1), 1, 0, 0.0, None)],
    )


def test_risk_tier_summaries_count_score_of_25_as_low(make):
    retail_customer = {"segment": "Retail"}
    book = make.book(
        [
            retail_customer,
            retail_customer,
            {**retail_customer, "risk_rating": "low"},
            {"risk_rating": "Medium"},
        ],
        [{"is_flagged": True}, {"is_flagged": None}],
    )
    scores_df = risk.customer_risk_scores(book)
    assert_rows_equal(
        risk.compute_risk_distribution(scores_df),
        [
            ("Low", "Retail", 2, 17.5, 0.5, 2 / 3),
            (None, "Retail", 1, None, 0.0, 1 / 3),
            ("Medium", None, 1, 40.0, 0.0, 1.0),
        ],
    )
    assert_rows_equal(
        risk.compute_risk_tier_share(scores_df),
        [
            ("Retail", "Low", 2, 2 / 3),
            ("Retail", None, 1, 1 / 3),
            (None, "Medium", 1, 1.0),
        ],
    )
    assert_rows_equal(
        risk.count_customers_by_tier(scores_df), [("Low", 2), ("Medium", 1), (None, 1)]
    )


def test_month_end_transaction_changes_risk_tier_in_same_month(make):
    book = make.book(
        [{}, {"risk_rating": None}],
        [
            *make_transactions_on_days(60, is_flagged=True),
            *make_transactions_on_days(61),
            {"transaction_date": None, "is_flagged": True},
        ],
    )
    _, february_end, march_end, *later_month_ends = month_ends(2024)
    assert_rows_equal(
        risk_history.risk_tier_history(book, 2024),
        [
            (february_end, "Low", "Medium", 1),
            (march_end, "Medium", "Low", 1),
            *((month_end, "Low", "Low", 1) for month_end in later_month_ends),
        ],
    )


def test_score_performance_uses_previous_month_end_scores(make):
    outcomes = [
        ("C1", ESCALATED_STATUS),
        ("C1", CLOSED_STATUS),
        ("C2", CLOSED_STATUS),
        ("C3", ESCALATED_STATUS),
        (None, CLOSED_STATUS),
    ]
    book = make.book(
        [{}, {}, {"risk_rating": None}],
        [
            *make_transactions_on_days(31, is_flagged=True),
            *make_transactions_on_days(32, is_flagged=True, customer_id="C2"),
        ],
        [
            *(
                {"customer_id": customer_id, "alert_date": day(32), **status}
                for customer_id, status in outcomes
            ),
            {"alert_date": day(32)},
            {"alert_date": day(61), **CLOSED_STATUS},
        ],
    )
    assert_rows_equal(
        risk_history.compute_score_performance_by_month(book, 2024),
        [(FEBRUARY, 1, 2, 2 / 3, 0.75), (MARCH, 0, 1, 1.0, None)],
    )


def test_score_drift_buckets_boundary_scores_consistently(spark):
    baseline_df = scores(spark, "40.0", "40.0", None)
    current_df = scores(spark, "39.9", "40.0", None)
    expected_psi = (0.5 - 0.0001) * log(0.5 / 0.0001) + (0.5 - 1) * log(0.5)
    assert_rows_equal(
        stability.compute_risk_score_drift(baseline_df, current_df),
        [(2, 40.0, 39.95, expected_psi, "drift")],
    )


def test_amount_drift_includes_null_amounts_in_bucket_share_denominator(make):
    transactions_df = make.transactions(
        *make_transactions_on_days(182),
        *make_transactions_on_days(182, 183, transaction_type=None),
        *make_transactions_on_days(183, transaction_type="ACH"),
        *amounts(100, 99.99, None, None, transaction_date=day(183)),
    )
    expected_psi = (0.25 - 0.0001) * log(0.25 / 0.0001) + (0.25 - 1) * log(0.25)
    assert_rows_equal(
        stability.compute_amount_drift_by_type(
            transactions_df, *half_year_periods(2024)
        ),
        [("POS", day(183), 1, 4, expected_psi, "drift")],
    )


def test_distribution_drift_severity_at_psi_thresholds(spark):
    psi_rows = list(enumerate([None, 0.1999, 0.2, 0.3, 0.3001]))
    psi_df = spark.createDataFrame(psi_rows, "batch_id long, psi double")
    alerts_df = drift.distribution_drift_alerts(psi_df)
    assert_rows_equal(
        alerts_df.select("batch_id", "severity"),
        [(2, "WARNING"), (3, "WARNING"), (4, "CRITICAL")],
    )


def test_detect_drift_returns_all_alerts_for_each_batch(make):
    def make_rows(flagged_count: int, **overrides) -> list[dict]:
        return [{"is_flagged": n < flagged_count, **overrides} for n in range(100)]

    baseline = Baseline.from_profile(
        compute_baseline(make.transactions(*make_rows(20)), make_utc_timestamp(1))
    )
    batches_df = make.batches(
        *make_rows(21),
        {"is_flagged": None},
        *make_rows(20, batch_id=2, amount_cad=59.99),
    )
    assert_rows_equal(
        drift.detect_drift(batches_df, baseline)[
            "batch_id", "metric", "severity", "pct_change"
        ],
        [
            (1, "flag_rate", "WARNING", 5),
            (2, "amount_mean", "CRITICAL", 40),
            (2, "transaction_amount_distribution", "CRITICAL", 0),
        ],
    )


def test_monitor_view_formats_amount_and_assigns_flag_class(make):
    transactions_df = make.transactions(
        {"amount_cad": 1000, "flag_reason": "STRUCTURING"},
        {"amount_cad": -999.99, "flag_reason": "structuring"},
        {"amount_cad": 0, "flag_reason": "ROUND_AMOUNT_CASH"},
        {"amount_cad": None},
    )
    assert_rows_equal(
        lookup.transaction_monitor_view(transactions_df).select(
            "amount_text", "flag_class"
        ),
        [
            ("$1,000.00", "flag-red"),
            ("-$999.99", ""),
            ("$0.00", "flag-yellow"),
            (None, ""),
        ],
    )


def test_quality_checks_flag_zero_amounts_future_dates_and_inactive_customers(make):
    customers_df = make.customers({}, {})
    transactions_df = make.transactions(
        *amounts(0, 0.01, None),
        *make_transactions_on_days(9, 10),
        {"customer_id": None},
        {"customer_id": "c2"},
    )
    assert_rows_equal(
        quality.inactive_customers(customers_df, transactions_df), [("C2",)]
    )
    issues_df = quality.quality_issues(customers_df, transactions_df, day(9))
    assert_rows_equal(
        issues_df,
        [
            ("Non-positive transaction amounts", 1, "High"),
            ("Future-dated transactions", 1, "Medium"),
            ("Customers with zero transactions", 1, "Low"),
        ],
    )
    assert_rows_equal(quality.quality_summary(issues_df), [(3, 1, Decimal("62.5"))])


def test_anomaly_rule_overlap_treats_null_flag_as_unflagged(make):
    outliers_df = make.transactions({"is_flagged": True}, *[{"is_flagged": None}] * 15)
    assert_rows_equal(
        outliers.anomaly_rule_overlap(outliers_df), [(16, 1, Decimal("6.3"))]
    )
    assert_rows_equal(
        outliers.anomaly_rule_overlap(outliers_df.limit(0)), [(0, 0, None)]
    )


def test_structuring_zone_upper_bound_is_exclusive(make):
    transactions_df = make.transactions(
        *make_cash_deposits(9499.99, 9500, 9999.99, 10000, None), *amounts(9600)
    )
    assert_rows_equal(
        structuring_zone_count(cash_amount_bands(transactions_df)), [(2,)]
    )


def test_alert_pagination_fills_all_pages_except_last(make):
    alerts_df = make.alerts({}, {"status": None}, {}, {}, {}, {"alert_id": "a"})
    pages_df = paging.page_alerts(alerts_df, "Under Review", size=2)
    assert_rows_equal(
        pages_df.select("page_no", "row_no", "alert_id"),
        [
            (0, 1, "A00001"),
            (0, 2, "A00003"),
            (1, 1, "A00004"),
            (1, 2, "A00005"),
            (2, 1, "a"),
        ],
    )
