"""Boundary tests for data quality checks, the population stability index (PSI) and drift alerts."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from fundsieve import Policy
from fundsieve.operators import drift, quality, stability
from fundsieve.operators.baseline import Baseline, compute_baseline
from tests.comparison import assert_rows_equal
from tests.tables import MAX_AMOUNT, amounts, make_utc_timestamp


def psi_of(make, baseline, current, policy=Policy()):
    baseline_dist = stability.compute_exact_distribution(
        make.transactions(*amounts(*baseline)), "amount_cad", policy
    )
    return stability.compute_amount_psi(
        make.batches(*amounts(*current)), baseline_dist, policy
    ).first()


def test_null_amount_fails_positive_check_with_zero_failed_count(make):
    results = quality.check_results(
        quality.batch_quality(make.batches(*amounts(5, None)))
    )
    assert_rows_equal(
        results.filter("NOT passed").select("check_name", "failed_count"),
        [("no_null_amounts", 1), ("positive_amounts", 0)],
    )


def test_clean_batch_gets_max_quality_score_on_both_scales(make):
    scores = quality.batch_quality(make.batches({})).select(
        "quality_score", "quality_score_compat"
    )
    assert_rows_equal(scores, [(100, 125)])


def test_reconciliation_break_counts_unflagged_rows_of_flagged_id(make):
    df = make.transactions(
        {"transaction_id": "T", "is_flagged": True}, {"transaction_id": "T"}
    )
    assert_rows_equal(
        quality.alert_reconciliation(df, make.alerts()), [("T", "missing_alert", 2, 0)]
    )


def test_validate_dataset_supports_typed_columns(make):
    df = make.transactions({}, {"transaction_date": None, "amount_cad": None})
    assert_rows_equal(
        quality.validate_dataset(df, 2), [(2, 2, 100, 1, True, True, False, False)]
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [7],
        [5, 5, 5],
        [-40, 0, 1, 9999, 10000, 10001],
        [10**9, 10**9 + 1, 10**9 + 5],
    ],
)
def test_baseline_aggregates_bands_into_totals_and_stddev(make, values):
    profile = compute_baseline(
        make.transactions(*amounts(*values, None)), make_utc_timestamp(0)
    ).first()
    expected_std = pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
    assert (profile["n_records"], profile["amount_count"]) == (
        len(values) + 1,
        len(values),
    )
    assert (profile["amount_total"] or 0, profile["amount_std"]) == (
        sum(values),
        expected_std,
    )


def test_unchanged_distribution_is_stable(make):
    assert psi_of(make, range(1, 101), range(1, 101))[1:] == (0.0, "stable", None)


def test_psi_smooths_empty_buckets(make):
    assert psi_of(make, range(1, 101), [1000] * 5)[1:] == (
        pytest.approx(8.2831, abs=1e-4),
        "drift",
        "CRITICAL",
    )


@pytest.mark.parametrize("buckets", [3, 10, 20])
def test_psi_matches_histogram_reference(make, buckets):
    rng = np.random.default_rng(buckets)
    baseline = rng.geometric(0.2, 301).tolist()
    current = rng.geometric(0.1, 200).tolist()
    inner_edges = np.quantile(baseline, np.arange(1, buckets) / buckets).round(6)

    def compute_proportions(values, total):
        counts = np.bincount(
            np.searchsorted(inner_edges, values, "right"), minlength=buckets
        )
        return np.array([count / total or 0.0001 for count in counts])

    before = compute_proportions(baseline, 301)
    after = compute_proportions(current, 201)
    actual = psi_of(make, baseline, [*current, None], Policy(psi_buckets=buckets))
    assert actual.psi == pytest.approx((after - before) @ np.log(after / before))


def test_drift_warns_at_threshold_and_is_critical_only_above_twice_threshold(make):
    baseline = Baseline.of_metrics(make.transactions({"amount_cad": 100}))
    batches = make.batches(
        *({"batch_id": n, "amount_cad": n} for n in (80, 119, 120, 140, 141))
    )
    alerts = drift.metric_drift_alerts(batches, baseline)
    assert_rows_equal(
        alerts.select("batch_id", "severity"),
        [(80, "WARNING"), (120, "WARNING"), (140, "WARNING"), (141, "CRITICAL")],
    )
    assert alerts.filter("batch_id = 80").first().message == (
        "Mean transaction amount changed by 20.0% (threshold: 20%). "
        "Baseline: 100.0000 → Current: 80.0000."
    )


def test_rates_are_compared_as_exact_fractions(make):
    baseline = Baseline.of_metrics(
        make.transactions(*({"is_flagged": n < 1} for n in range(5)))
    )
    batch = make.batches(
        *({"is_flagged": n < 21} for n in range(100)), {"is_flagged": None}
    )
    alerts = drift.metric_drift_alerts(batch, baseline).select("metric", "pct_change")
    assert_rows_equal(alerts, [("flag_rate", 5)])


def test_extreme_drift_is_reported_without_precision_loss(make):
    baseline = Baseline.of_metrics(make.transactions({"amount_cad": "0.01"}))
    alerts = drift.metric_drift_alerts(
        make.batches({"amount_cad": MAX_AMOUNT}), baseline
    )
    assert_rows_equal(
        alerts.select("current_value", "pct_change"), [(MAX_AMOUNT, (10**18 - 2) * 100)]
    )


def test_no_drift_alert_for_zero_baseline_or_all_null_values(make):
    baseline = Baseline.of_metrics(make.transactions({}))
    batch = make.batches(
        {"is_flagged": True, "flag_reason": "STRUCTURING", "amount_cad": None}
    )
    assert drift.metric_drift_alerts(batch, baseline).isEmpty()


def test_high_risk_rate_monitoring_is_opt_in(make):
    baseline = Baseline.of_metrics(
        make.transactions({"flag_reason": "HIGH_RISK_JURISDICTION"})
    )
    assert drift.metric_drift_alerts(make.batches({}), baseline).isEmpty()
    opt_in_policy = Policy(hrc_rate_limit=Decimal("0.125"))
    assert (
        "(threshold: 12.5%)"
        in drift.metric_drift_alerts(make.batches({}), baseline, opt_in_policy)
        .first()
        .message
    )


def test_rate_denominator_includes_null_flag_reasons(make):
    profile = compute_baseline(
        make.transactions({"flag_reason": "STRUCTURING"}, {}, {}, {}),
        make_utc_timestamp(1),
    )
    assert profile.first().structuring_rate == 0.25


def test_baseline_buckets_use_all_non_null_amounts(make):
    df = make.transactions(*amounts(None, 30, 10, 20, 1000, 2000))
    profile = compute_baseline(df, make_utc_timestamp(1), Policy(psi_buckets=2)).first()
    assert (profile.edges, profile.counts) == ([30], [2, 3])
    assert (profile.n_records, profile.amount_p50) == (6, 30)
