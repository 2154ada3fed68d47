"""Tests for end-to-end latency from file arrival to alert availability."""

from __future__ import annotations

import time

from fundsieve.jobs.latency import compute_latency_metrics, measure_alert_latency
from fundsieve.operators.risk import customer_risk_scores
from fundsieve.sources.tables import SnapshotTable
from tests.comparison import assert_rows_equal
from tests.tables import amounts, day, make_utc_timestamp


def test_latency_percentiles_are_not_interpolated(spark):
    latencies = [
        *[(1, 100.0 * n) for n in range(1, 21)],
        (1, None),
        (2, None),
        (3, 7.5),
    ]
    metrics_df = compute_latency_metrics(
        spark.createDataFrame(latencies, ["day", "latency_ms"]), ["day"]
    )
    assert_rows_equal(
        metrics_df,
        [
            (1, 21, 20, 1000, 1900, 2000, 9),
            (2, 1, 0, *[None] * 3, 0),
            (3, 1, 1, *[7.5] * 3, 1),
        ],
    )


def test_alert_latency_is_measured_once_from_first_arrival(spark, make, folder):
    (duplicate_txn,) = amounts(20_000, transaction_id="twice")
    rows = [
        duplicate_txn,
        *amounts(10_000, 30_000),
        duplicate_txn,
        *amounts(5, posted_at=make_utc_timestamp(21, hour=0)),
    ]
    feed_df = make.table("txn_feed", *rows).coalesce(1)
    start_time = time.time()
    report_df = measure_alert_latency(
        feed_df, customer_risk_scores(make.book()), folder, 3, 0.3
    )
    assert_rows_equal(
        report_df.select(report_df.columns[:3]), [(day(20), 3, 2), (day(21), 1, 0)]
    )

    alert_log_df, run_report_df = (
        SnapshotTable(spark, f"{folder}/{name}").read()
        for name in ("alert_log", "run_report")
    )
    first_alert, second_alert = alert_log_df.orderBy("arrived_at").collect()
    assert (first_alert.transaction_id, first_alert.risk_tier) == ("twice", "Low")
    assert (
        start_time
        < first_alert.arrived_at.timestamp()
        < first_alert.readable_at.timestamp()
        < time.time()
    )
    run_metrics = run_report_df.first()
    assert [run_metrics.p50_ms, run_metrics.max_ms] == sorted(
        [first_alert.latency_ms, second_alert.latency_ms]
    )
    assert run_metrics.deliveries == 3 and run_metrics.ms_between_deliveries >= 300
