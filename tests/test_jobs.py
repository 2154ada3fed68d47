"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from fundsieve import Warehouse
from fundsieve.errors import InputError
from fundsieve.jobs import (
    alert_queue,
    audit,
    csv_load,
    dashboard,
    export,
    feed,
    filings,
    monitor,
    release,
    report,
    statistics,
)
from fundsieve.operators import activity
from fundsieve.operators.baseline import compute_baseline
from fundsieve.operators.drift import drift_alerts
from fundsieve.operators.exposure import jurisdiction_exposure
from fundsieve.operators.quality import check_results, quality_issues
from fundsieve.operators.risk import customer_risk_scores
from fundsieve.operators.structuring import detect_structuring
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable
from tests.awkward import write_edge_case_tables
from tests.comparison import assert_rows_equal
from tests.failures import stopping_at
from tests.tables import (
    amounts,
    make_cash_deposits,
    day,
    make_utc_timestamp,
    make_transactions_on_days,
)

ESCALATED_STATUS = {"status": "Escalated to FINTRAC"}


@pytest.fixture
def book(make):
    customers = [{"risk_rating": "High", "is_pep": True}, {}]
    return make.book(customers, make_cash_deposits(*[9600] * 5, 20), [ESCALATED_STATUS])


@pytest.fixture
def snapshot(spark, folder):
    return lambda name: SnapshotTable(spark, f"{folder}/{name}").read()


@pytest.fixture
def log(spark, folder):
    return lambda name: AppendOnlyTable(spark, f"{folder}/{name}").read()


def test_report_writes_outputs_and_translates_only_headings(book, folder, snapshot):
    french_df = report.run_report(
        book,
        folder,
        day(9),
        make_utc_timestamp(9),
        "fr",
        with_sql=True,
        with_export=True,
    )
    english_df = report.build_report_summary(
        book, report.build_report_analyses(book, day(9))
    )
    assert_rows_equal(
        french_df.select("metric", "value"), english_df.select("metric", "value")
    )
    assert (
        french_df.filter("metric = 'total_issues'").first().section_label
        == "Qualité des données"
    )
    assert french_df.filter(french_df.run_at == make_utc_timestamp(9)).count() == 13
    for table_name in ("top_structuring", "top_velocity", "top_critical_customers"):
        assert_rows_equal(
            snapshot(table_name).select("row_no", "customer_id"), [(1, "C1")]
        )
    assert snapshot("sql_previews").count() == 4
    assert len(list(Path(folder, "export").iterdir())) == 6


def test_report_rejects_unsupported_language_before_writing(book, folder):
    with pytest.raises(ValueError, match="en or fr"):
        report.run_report(book, folder, day(9), make_utc_timestamp(9), "de")
    assert not Path(folder).exists()


def test_export_overwrites_partial_output_and_preserves_unrelated_files(book, folder):
    Path(folder, "alerts").mkdir(parents=True)
    Path(folder, "alerts", "part-0.csv").write_text("alert_id,trans")
    Path(folder, "notes.txt").write_text("mine")
    totals_df = export.compute_control_totals(
        export.export_csv({"alerts": book.alerts}, folder)
    )
    assert_rows_equal(totals_df, [("alerts", 1, 100)])
    assert Path(folder, "notes.txt").exists()


def test_statistics_job_requires_all_datasets_and_writes_four_charts(
    spark, book, folder, snapshot
):
    datasets = export.build_export_datasets(book)
    export.export_csv({"transactions": datasets["transactions"]}, f"{folder}/csv")
    with pytest.raises(InputError, match="customers"):
        statistics.run_statistics(spark, f"{folder}/csv", folder)
    export.export_csv(datasets, f"{folder}/csv")
    assert (
        statistics.run_statistics(spark, f"{folder}/csv", folder)
        .first()
        .structuring_zone_txns
        == 5
    )
    for chart in ("amount_histogram", "monthly_volume", "tier_share", "cash_bands"):
        assert not snapshot(f"charts/{chart}").isEmpty()


def test_dashboard_scores_duplicate_customers_and_lists_rejected_assets(
    make, folder, snapshot
):
    assets_df = make.table(
        "json_assets",
        {
            "dataset": "customers",
            "json_text": json.dumps([{"customer_id": "C1"}] * 2 + [{}]),
        },
        {
            "dataset": "alerts",
            "json_text": json.dumps([{"customer_id": "C1", **ESCALATED_STATUS}]),
        },
        {"dataset": "ledgers", "json_text": "[]"},
    )
    assert_rows_equal(
        dashboard.refresh_dashboard(assets_df, folder),
        [(3, 0, 1, 1, 100, None, 0, 0, 50)],
    )
    assert_rows_equal(snapshot("rejected_assets"), [(3, "ledgers")])
    assert_rows_equal(
        snapshot("risk_scores").select("score_breakdown.escalations"),
        [(0,), (10,), (10,)],
    )


def test_failed_checks_are_reported_but_do_not_block_baseline_update(
    spark, make, folder
):
    assert monitor.load_baseline(spark, folder) is None
    for run_number, rows in enumerate([amounts(900), amounts(-5, 10)], start=1):
        reports_df = monitor.run_monitoring(
            make.transactions(*rows),
            folder,
            folder,
            make_utc_timestamp(run_number),
            set_baseline=True,
        )
    baseline = monitor.load_baseline(spark, folder)
    assert baseline.totals["n_records"] == 2
    assert baseline.computed_at.timestamp() == make_utc_timestamp(2).timestamp()
    assert_rows_equal(
        check_results(reports_df).filter("NOT passed"),
        [(0, "positive_amounts", False, 1)],
    )
    assert drift_alerts(reports_df).isEmpty()


def test_monitor_skips_drift_without_baseline_and_upserts_reports(spark, make, folder):
    batches_df = make.batches(*amounts(900, 901, batch_id=1), *amounts(900, batch_id=2))
    initial_reports_df = monitor.run_monitoring(
        batches_df, folder, folder, make_utc_timestamp(1)
    )
    assert_rows_equal(
        initial_reports_df.select("psi", "healthy", "baseline_records"),
        [(None, True, None)] * 2,
    )

    history_df = make.transactions(*amounts(*range(1, 21)))
    monitor.save_baseline(compute_baseline(history_df, make_utc_timestamp(2)), folder)
    monitor.run_monitoring(
        batches_df.filter("batch_id = 1"), folder, folder, make_utc_timestamp(3)
    )
    reports_df = monitor.report_table(spark, folder).read()
    assert_rows_equal(reports_df.select("batch_id", "healthy"), [(1, False), (2, True)])
    assert_rows_equal(
        drift_alerts(reports_df).select("metric"),
        [("amount_mean",), ("transaction_amount_distribution",)],
    )


def test_held_batch_is_released_once_complete(make, folder, log):
    manifests_df = make.table(
        "batch_manifests", {"batch_id": 1}, {"batch_id": 2, "declared_rows": 2}
    )
    initial_rows = [{"batch_id": 1}, {"batch_id": 2}]
    for _ in range(2):
        release.release_batches(make.batches(*initial_rows), manifests_df, folder)
    assert_rows_equal(log("released").select("batch_id"), [(1,)])
    assert_rows_equal(
        log("held").select("batch_id", "failed_assertions"), [(2, ["count_ok"])]
    )
    release.release_batches(
        make.batches(*initial_rows, {"batch_id": 2}), manifests_df, folder
    )
    assert_rows_equal(log("released").select("batch_id"), [(1,), (2,), (2,)])


@pytest.mark.parametrize("stopped_table", ["transactions", "quarantine"])
def test_csv_load_resumes_without_loading_duplicates(make, folder, log, stopped_table):
    def make_csv_lines(*ids):
        return make.table(
            "csv_lines",
            *({"raw_line": f"{id_},C1,2023-05-01,POS,,5,,,"} for id_ in ids),
        )

    with stopping_at(f"{folder}/{stopped_table}"):
        csv_load.load_transaction_lines(make_csv_lines("T1", "T1", ""), folder)
    outcomes_df = csv_load.load_transaction_lines(
        make_csv_lines("T1", "T1", "", "T1", "T2"), folder
    )
    assert_rows_equal(
        outcomes_df.select("line_id", "outcome"),
        enumerate(
            ["loaded", "duplicate", "missing_id", "duplicate", "loaded"], start=1
        ),
    )
    assert log("quarantine").columns == [
        "line_id",
        "file_name",
        "line_no",
        "raw_line",
        "reason",
    ]


def test_screening_rerun_preserves_existing_alerts(make, folder):
    initial_alerts = feed.screen_feed_to_alerts(
        make.table("txn_feed", *amounts(9100, 5)), folder
    ).collect()
    queue_df = feed.screen_feed_to_alerts(
        make.table("txn_feed", *amounts(9200, 5, 9300)), folder
    )
    assert_rows_equal(
        queue_df.select("transaction_id", "amount_cad"),
        [("T00001", 9100), ("T00003", 9300)],
    )
    assert set(initial_alerts) < set(queue_df.collect())


def test_upsert_replaces_all_matching_rows_and_is_idempotent(make, folder):
    existing_df = make.transactions(
        *amounts(1, 1, transaction_id="kept"), *amounts(2, 3, transaction_id="fix")
    )
    incoming_df = make.table(
        "txn_feed",
        *make_transactions_on_days(200, 200, transaction_id="fix", amount_cad=9100),
        {"transaction_id": "new", "amount_cad": 4},
    )
    with stopping_at(f"{folder}/transactions/0000000002"):
        feed.upsert_feed(existing_df, incoming_df, folder)
    for _ in range(2):
        merged_df = feed.upsert_feed(existing_df, incoming_df, folder)
        assert_rows_equal(
            merged_df.select("amount_cad", "is_flagged", "origin"),
            [
                (1, False, "kept"),
                (1, False, "kept"),
                (9100, True, "updated"),
                (4, False, "inserted"),
            ],
        )


def test_alert_merge_handles_out_of_order_and_duplicate_updates(make, folder, log):
    alerts_df = make.alerts({}, {})
    newer_updates = [
        {
            "update_id": 3,
            "changed_at": make_utc_timestamp(5),
            "status": "second of a tie",
        },
        {"update_id": 9, "changed_at": make_utc_timestamp(5), "alert_id": "unknown"},
    ]
    older_updates = [
        {
            "update_id": 2,
            "changed_at": make_utc_timestamp(5),
            "status": "first of a tie",
        },
        {
            "update_id": 7,
            "changed_at": make_utc_timestamp(1),
            "status": "older",
            "assigned_to": "Analyst C",
        },
    ]
    for updates in (newer_updates, older_updates, newer_updates + newer_updates):
        queue_df = alert_queue.merge_alert_updates(
            alerts_df, make.table("alert_updates", *updates), folder
        )
    assert_rows_equal(
        queue_df.select("alert_id", "status", "assigned_to", "update_count"),
        [
            ("A00001", "second of a tie", "Analyst C", 3),
            ("A00002", "Under Review", "Analyst A", 0),
        ],
    )
    assert_rows_equal(log("quarantine").select("update_id"), [(9,)])


def test_audit_log_resumes_from_first_incomplete_run(make, folder):
    as_of_dates = [day(10), day(20), day(30)]
    with stopping_at(str(day(20))):
        audit.log_scoring_runs(make.book([{"risk_rating": "Low"}]), as_of_dates, folder)
    for rating in ("High", "Medium"):
        audit_log_df = audit.log_scoring_runs(
            make.book([{"risk_rating": rating}]), as_of_dates, folder
        )
        assert_rows_equal(
            audit_log_df.select("as_of", "risk_rating"),
            zip(as_of_dates, ["Low", "High", "High"]),
        )


def test_filing_extracts_are_idempotent(make, folder, snapshot):
    customers_df = make.customers({})
    alerts_df = make.alerts(
        ESCALATED_STATUS,
        {**ESCALATED_STATUS, "customer_id": "?"},
        {**ESCALATED_STATUS, "alert_date": None},
    )
    for _ in range(2):
        large_cash_df = filings.extract_large_cash(
            make.transactions(*make_cash_deposits(10000, 9999.99)), customers_df, folder
        )
        suspicious_reports_df = filings.extract_suspicious_reports(
            alerts_df, customers_df, folder
        )
    assert large_cash_df.count() == 1
    assert_rows_equal(
        suspicious_reports_df.select("transaction_ids", "reasons"), [(["T00001"], [])]
    )
    assert_rows_equal(
        snapshot("set_aside").select("problem"), [("undated",), ("unknown_customer",)]
    )


def test_report_shared_scan_matches_standalone_analyses(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    tables = Warehouse(spark, str(tmp_path)).book
    activity_df = activity.activity_totals(tables.transactions, day(9))
    for result_df, expected_df in (
        (activity.structuring(activity_df), detect_structuring(tables.transactions)),
        (
            activity.jurisdiction_exposure(activity_df),
            jurisdiction_exposure(tables.transactions),
        ),
        (activity.risk_scores(activity_df, tables), customer_risk_scores(tables)),
        (
            activity.quality_issues(activity_df, tables.customers, day(9)),
            quality_issues(tables.customers, tables.transactions, day(9)),
        ),
    ):
        assert result_df.dtypes == expected_df.dtypes
        assert_rows_equal(result_df, expected_df)
