"""Tests for incremental jobs: filings, alert history and book refresh."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import unix_seconds

from fundsieve.errors import VerificationError
from fundsieve.jobs.alert_queue import (
    record_alert_history,
    get_transaction_alert_history,
)
from fundsieve.jobs.filings import extract_suspicious_reports, file_escalations
from fundsieve.jobs.refresh import load_last_refresh, refresh_book
from fundsieve.operators.alert_history import alert_versions
from fundsieve.sources.tables import AppendOnlyTable
from tests.comparison import assert_rows_equal
from tests.failures import stopping_at
from tests.tables import Make, day, make_utc_timestamp

ESCALATED_STATUS = {"status": "Escalated to FINTRAC"}


def test_escalation_after_monthly_filing_creates_amendment(spark, make, folder):
    customers = make.customers({})
    updated_alerts = make.alerts(ESCALATED_STATUS, ESCALATED_STATUS)
    extract_suspicious_reports(make.alerts(ESCALATED_STATUS, {}), customers, folder)
    reports = extract_suspicious_reports(updated_alerts, customers, folder)
    assert_rows_equal(
        reports.select("alert_count", "transaction_ids"), [(2, ["T00001", "T00002"])]
    )
    assert_rows_equal(
        spark.read.json(f"{folder}/outbox/*").select(
            "filing_id", "amends", "transaction_ids"
        ),
        [
            ("C1/2024-01-01/1", None, ["T00001"]),
            ("C1/2024-01-01/2", "C1/2024-01-01/1", ["T00002"]),
        ],
    )

    paths_before_rerun = set(Path(folder).rglob("*"))
    extract_suspicious_reports(updated_alerts, customers, folder)
    assert set(Path(folder).rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("stop", ["/ledger/", "/outbox/", "/set_aside/"])
def test_interrupted_filing_does_not_lose_or_duplicate_alerts(
    spark, make, folder, stop
):
    customers = make.customers({})
    undated_alert = {**ESCALATED_STATUS, "alert_date": None}
    with stopping_at(stop, after_writing=stop == "/ledger/"):
        file_escalations(
            make.alerts(ESCALATED_STATUS, undated_alert, {}), customers, folder
        )
    queue = make.alerts(
        {"status": None}, undated_alert, {**ESCALATED_STATUS, "amount_cad": None}
    )
    assert_rows_equal(
        file_escalations(queue, customers, folder)
        .account(queue)
        .drop("customer_id", "month"),
        [
            ("A00001", 1, "original", 1, 100, False),
            ("A00002", 1, "set_aside", None, None, True),
            ("A00003", 2, "amendment", 1, None, True),
        ],
    )
    assert_rows_equal(
        AppendOnlyTable(spark, f"{folder}/set_aside").read().select("problem"),
        [("undated",)],
    )


def test_history_applies_late_update_in_event_time_order(spark, make, folder):
    queue = make.alerts({"assigned_to": None})
    close_update = {
        "update_id": 1,
        "changed_at": make_utc_timestamp(9),
        "status": "Closed",
    }
    late_update = {
        "update_id": 2,
        "changed_at": make_utc_timestamp(5),
        "status": "Closed",
        "assigned_to": "B",
    }
    orphan_update = {"update_id": 3, "alert_id": "unknown", "status": "Closed"}
    record_alert_history(
        queue,
        make.table("alert_updates", close_update, close_update, orphan_update),
        folder,
    )

    def read_versions():
        history = get_transaction_alert_history(spark, folder, "T00001")
        return history.select("version_no", "status", "assigned_to", "update_id")

    with stopping_at("/history/"):
        record_alert_history(queue, make.table("alert_updates", late_update), folder)
    assert_rows_equal(
        read_versions(), [(0, "Under Review", None, None), (1, "Closed", None, 1)]
    )
    record_alert_history(queue, make.table("alert_updates", orphan_update), folder)
    assert_rows_equal(
        read_versions(), [(0, "Under Review", None, None), (1, "Closed", "B", 2)]
    )
    assert get_transaction_alert_history(spark, folder, "unknown").isEmpty()
    assert AppendOnlyTable(spark, f"{folder}/quarantine").read().count() == 1


def test_frequently_updated_alert_has_contiguous_versions_across_ranges(unbroadcast):
    make = Make(unbroadcast)
    updates = [{"changed_at": make_utc_timestamp(1), "assigned_to": "B"}]
    updates += [
        {"changed_at": make_utc_timestamp(n), "status": f"step {n // 100}"}
        for n in range(2, 600)
    ]
    history = alert_versions(make.alerts({}), make.table("alert_updates", *updates))
    version_starts = [1, 2, 100, 200, 300, 400, 500]
    expected_valid_to = [
        int(make_utc_timestamp(n).timestamp()) for n in version_starts
    ] + [None]
    expected_statuses = ["Under Review"] * 2 + [f"step {n}" for n in range(6)]
    assert_rows_equal(
        history.select("version_no", "status", "assigned_to", unix_seconds("valid_to")),
        zip(range(8), expected_statuses, ["Analyst A"] + ["B"] * 7, expected_valid_to),
    )


def test_refresh_publishes_tables_atomically(spark, make, folder):
    book = make.book(
        [{}, {"risk_rating": None}], [{"is_flagged": True}], [ESCALATED_STATUS]
    )
    correction = make.table("txn_feed", {"amount_cad": 5})
    suspicious_txn = make.table(
        "txn_feed", {"transaction_id": "new", "amount_cad": 9100}
    )
    reopen_update = make.table("alert_updates", {"status": "Under Review"})
    orphan_update = make.table(
        "alert_updates", {"update_id": 7, "alert_id": "ALT-new", **ESCALATED_STATUS}
    )

    def read_published_state():
        tables = load_last_refresh(spark, folder)
        first_score = tables.scores.orderBy("customer_id").first()
        return tables.transactions.count(), tables.queue.count(), first_score[5:]

    refresh_book(book, correction, reopen_update, folder, day(9))
    with stopping_at("/scores/", after_writing=True):
        refresh_book(book, suspicious_txn, orphan_update, folder, day(9))
    assert read_published_state() == (1, 1, (10, "Low", 50, "Medium", True, 0, 1))
    (manifest,) = spark.read.json(f"{folder}/published/*").collect()
    assert pq.read_table(f"{folder}/{manifest['transactions']}")[
        "amount_cad"
    ].to_pylist() == [5]

    tables = refresh_book(book, correction, orphan_update, folder, day(0))
    assert read_published_state() == (2, 2, (25, "Low", 50, "Medium", True, 1, 2))
    assert tables.scores.filter("customer_id = 'C2'").first()["tier_changed"] is False
    assert ("Future-dated transactions", 2, "Medium") in tables.quality_issues.collect()
    assert AppendOnlyTable(spark, f"{folder}/updates/quarantine").read().count() == 1


def test_refresh_with_duplicate_alert_id_is_not_published(make, folder):
    book = make.book(alerts=[{"alert_id": "ALT-new"}])
    feed = make.table("txn_feed", {"transaction_id": "new", "amount_cad": 9100})
    with pytest.raises(VerificationError, match="1 alert ids repeat"):
        refresh_book(book, feed, make.table("alert_updates"), folder, day(9))
    assert not Path(folder, "published").exists()
