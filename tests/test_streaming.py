"""Tests for streaming jobs: restarts, and duplicate or late rows across micro-batches."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from fundsieve import Warehouse
from fundsieve.jobs.monitor import save_baseline
from fundsieve.operators.baseline import compute_baseline
from fundsieve.operators.risk import customer_risk_scores
from fundsieve.queries.streams import stream_alert_kpis
from fundsieve.sources.warehouse import TABLE_SCHEMAS
from fundsieve.streaming.alerts import AlertStream, HighValueStream, WorkloadStream
from fundsieve.streaming.copies import deduplicate_within_batches
from fundsieve.streaming.detection import StructuringStream, VelocityStream
from fundsieve.streaming.monitor import MonitorStream
from fundsieve.streaming.risk import RiskScoreStream
from fundsieve.streaming.sources import read_file_stream, replay_table
from tests.comparison import assert_rows_equal, get_physical_plan, stored_plans
from tests.failures import stopping_at
from tests.tables import (
    MAX_AMOUNT,
    Make,
    amounts,
    make_cash_deposits,
    day,
    make_utc_timestamp,
    make_transactions_on_days,
    write_parquet_file,
)


@pytest.fixture(scope="module")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file to a table's source directory and returns its stream."""
    file_counts = Counter()

    def add_file(table_name: str, *rows: dict):
        file_counts[table_name] += 1
        write_parquet_file(
            tmp_path / f"{table_name}.parquet" / f"{file_counts[table_name]}.parquet",
            table_name,
            rows,
        )
        return read_file_stream(
            spark, str(tmp_path / f"{table_name}.parquet"), TABLE_SCHEMAS[table_name]
        )

    return add_file


def test_single_file_is_replayed_once_as_multiple_micro_batches(
    spark, tmp_path, folder
):
    write_parquet_file(tmp_path / "txn_feed.parquet", "txn_feed", amounts(*[9100] * 7))
    for expected_batches in (3, 0):
        job = AlertStream(spark, folder)
        query = job.start(
            replay_table(Warehouse(spark, str(tmp_path)), "txn_feed", folder)
        )
        query.awaitTermination()
        assert (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            == expected_batches
        )
        assert job.result().count() == 7


def test_table_directory_is_processed_incrementally(spark, deliver, tmp_path, folder):
    deliver("aml_alerts", {"status": "Escalated to FINTRAC", "amount_cad": 20000})
    assert_rows_equal(
        stream_alert_kpis(spark, str(tmp_path), folder), [(1, 100, 20000, 1)]
    )
    deliver("aml_alerts", *amounts(None, 0, 10000))
    assert_rows_equal(
        stream_alert_kpis(spark, str(tmp_path), folder), [(4, 25, 10000, 1)]
    )


@pytest.mark.parametrize(
    "after_writing", [False, True], ids=["stop before", "stop after"]
)
def test_alerts_are_deduplicated_across_restarts(spark, deliver, folder, after_writing):
    stream = deliver("txn_feed", *amounts(9100, 5))
    with stopping_at("/alerts/", after_writing):
        AlertStream(spark, folder).start(stream).awaitTermination()
    for rows in (amounts(9100, 5), amounts(9100, 5, 9300)):
        job = AlertStream(spark, folder)
        job.start(deliver("txn_feed", *rows)).awaitTermination()
    assert_rows_equal(
        job.result().select("alert_id"), [("ALT-T00001",), ("ALT-T00003",)]
    )


def test_running_job_picks_up_new_files(spark, deliver, folder):
    job = AlertStream(spark, folder, every="100 milliseconds")
    query = job.start(deliver("txn_feed", *amounts(5)))
    try:
        deliver("txn_feed", {"transaction_id": "later", "amount_cad": 9100})
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result().select("transaction_id"), [("later",)])


def test_structuring_detection_ignores_redelivered_transactions(spark, deliver, folder):
    job = StructuringStream(spark, folder)
    for _ in range(2):
        job.start(deliver("txn_feed", *make_cash_deposits(9600))).awaitTermination()
        assert job.result().isEmpty()
    stream = deliver(
        "txn_feed",
        *make_cash_deposits(9700, transaction_id="other", transaction_date=None),
    )
    with stopping_at("/suspects/"):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()
    assert_rows_equal(job.result(), [("C1", 2, 19300, 9650, day(1), day(1))])


def test_replayed_micro_batch_does_not_duplicate_notifications(spark, deliver, folder):
    job = HighValueStream(spark, folder)
    scores = customer_risk_scores(Make(spark).book())
    stream = deliver("txn_feed", *amounts(10000.01, 10000))
    with stopping_at("/notices/", after_writing=True):
        job.start(stream, scores).awaitTermination()
    deliver("txn_feed", *amounts(10000.01, 10000), *amounts(20000, customer_id=None))
    job.start(stream, scores).awaitTermination()
    assert_rows_equal(
        job.result().select("transaction_id", "risk_tier", "delivery"),
        [("T00001", "Low", 0), ("T00003", None, 1)],
    )


def test_out_of_order_update_does_not_overwrite_newer_values(spark, deliver, folder):
    job = WorkloadStream(spark, folder)
    queue = Make(spark).alerts({}, {"amount_cad": None})
    newer = {"update_id": 2, "changed_at": make_utc_timestamp(9), "status": "Closed"}
    older = {
        "update_id": 5,
        "changed_at": make_utc_timestamp(1),
        "status": "Open",
        "assigned_to": "Analyst B",
    }
    for update in (newer, older):
        job.start(deliver("alert_updates", update), queue).awaitTermination()
    assert_rows_equal(
        job.result(),
        [("Analyst B", "Closed", 1, 100), ("Analyst A", "Under Review", 1, 0)],
    )


def test_late_row_triggers_burst_in_earlier_window(spark, deliver, folder):
    def make_row(transaction_id: str, transaction_day: int, posted_day: int) -> dict:
        return {
            "transaction_id": transaction_id,
            "transaction_date": day(transaction_day),
            "posted_at": make_utc_timestamp(posted_day),
        }

    job = VelocityStream(spark, folder)
    initial_rows = [
        *(make_row(txn_id, 10, 10) for txn_id in "abcd"),
        make_row("recent", 300, 300),
        make_row("stale", 10, 41),
    ]
    job.start(deliver("txn_feed", *initial_rows)).awaitTermination()
    assert job.result().isEmpty()

    stream = deliver(
        "txn_feed", make_row("just in time", 15, 45), make_row("future", 12, 11)
    )
    with stopping_at("/bursts/"):
        job.start(stream).awaitTermination()
    deliver("txn_feed", *initial_rows)
    job.start(stream).awaitTermination()
    assert_rows_equal(
        job.result(), [("C1", day(9), day(15), 5), ("C1", day(10), day(16), 5)]
    )
    assert_rows_equal(
        job.set_aside().select("transaction_id", "problem"),
        [("stale", "late"), ("future", "future_dated")],
    )


def test_scores_update_from_transaction_and_alert_streams(spark, deliver, folder):
    job = RiskScoreStream(spark, folder)
    customers = Make(spark).customers({}, {}, {})
    transactions = deliver(
        "bank_transactions", {"is_flagged": True}, {"customer_id": "unknown"}
    )
    alerts = deliver("aml_alerts", {"customer_id": "C2"})
    job.start(transactions, alerts, customers).awaitTermination()
    assert_rows_equal(
        job.result().select("customer_id", "composite_risk_score"),
        [("C1", 40), ("C2", 10)],
    )

    deliver("bank_transactions", {})
    deliver("aml_alerts", {"status": "Escalated to FINTRAC"})
    with stopping_at("/scores/", after_writing=True):
        job.start(transactions, alerts, customers).awaitTermination()
    job.start(transactions, alerts, customers).awaitTermination()
    assert_rows_equal(
        job.result().select("customer_id", "composite_risk_score"),
        [("C1", 35), ("C2", 10)],
    )


def test_input_batch_split_across_micro_batches_gets_one_complete_report(
    spark, deliver, folder
):
    save_baseline(
        compute_baseline(Make(spark).transactions({}), make_utc_timestamp(1)),
        f"{folder}/baseline",
    )
    job = MonitorStream(spark, folder)
    for rows in ([{"batch_id": 1}, {"batch_id": 2}], [{"batch_id": 1}]):
        job.start(
            deliver("incoming_batches", *rows), f"{folder}/baseline"
        ).awaitTermination()
    assert_rows_equal(
        job.result().select(
            "batch_id", "total_records", "failed_checks", "psi", "healthy"
        ),
        [(1, 2, 1, 0.0, False), (2, 1, 0, 0.0, True)],
    )


@pytest.mark.parametrize("stop", ["-delivery-", "/moves/"])
def test_replayed_micro_batch_applies_workload_deltas_once(
    spark, deliver, folder, stop
):
    job = WorkloadStream(spark, folder)
    queue = Make(spark).alerts({"assigned_to": None}, {})
    job.start(deliver("alert_updates", {"status": "Waiting"}), queue).awaitTermination()
    close_update = {
        "update_id": 2,
        "changed_at": make_utc_timestamp(9),
        "status": "Closed",
    }
    stream = deliver("alert_updates", close_update)
    with stopping_at(stop, after_writing=True):
        job.start(stream, queue).awaitTermination()
    job.start(stream, queue).awaitTermination()
    assert_rows_equal(
        job.result(), [(None, "Closed", 1, 100), ("Analyst A", "Under Review", 1, 100)]
    )
    assert_rows_equal(
        job.moves(after=0),
        [
            ("A00001", None, "Waiting", -1, -100, 1),
            ("A00001", None, "Closed", 1, 100, 1),
        ],
    )


def test_work_is_constant_across_equal_sized_micro_batches(
    spark, deliver, tmp_path, folder
):
    micro_batch_ids = range(30)
    for n in micro_batch_ids:
        rows = [{"transaction_id": f"{n}-{i}"} for i in range(6)]
        deliver("txn_feed", *(make_cash_deposits(9600, **row)[0] for row in rows))
        deliver("incoming_batches", *rows)
        deliver("bank_transactions", *rows)
        deliver(
            "alert_updates",
            {"update_id": n, "alert_id": f"A{n + 1:05d}", "status": "Closed"},
        )
    alerts, make = deliver("aml_alerts"), Make(spark)
    feed, batches, transactions, updates = (
        read_file_stream(
            spark,
            str(tmp_path / f"{table}.parquet"),
            TABLE_SCHEMAS[table],
            files_per_delivery=1,
        )
        for table in (
            "txn_feed",
            "incoming_batches",
            "bank_transactions",
            "alert_updates",
        )
    )
    job_inputs = {
        StructuringStream: (feed,),
        VelocityStream: (feed,),
        MonitorStream: (batches, f"{folder}/no baseline"),
        RiskScoreStream: (transactions, alerts, make.customers({}, {})),
        WorkloadStream: (updates, make.alerts(*[{}] * 30)),
    }
    jobs = [
        job_class(spark, f"{folder}/{job_class.__name__}") for job_class in job_inputs
    ]
    with stored_plans() as plans:
        handles = [job.start(*job_inputs[type(job)]) for job in jobs]
        for handle in handles:
            handle.awaitTermination()

    for query in (
        query for handle in handles for query in getattr(handle, "queries", [handle])
    ):
        nonempty_batches = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
        state_update_counts = [
            tuple(state.numRowsUpdated for state in batch.stateOperators)
            for batch in nonempty_batches
        ]
        assert len(state_update_counts) == 30 and len(set(state_update_counts[1:])) == 1
    # Aggregations read no stored output except the previous workload and this micro-batch's deltas.
    aggregate_plans = "".join(plan for plan in plans if "Aggregate" in plan)
    assert set(re.findall(rf"{folder}/\w+/(\w+)/", aggregate_plans)) == {
        "workload",
        "moves",
    }
    scanned_partitions = re.findall(r"/moves/changes(.*)\]", aggregate_plans)
    assert scanned_partitions == [f"/delivery={n}" for n in micro_batch_ids]

    count_columns = (
        "txn_count",
        "txn_count",
        "total_records",
        "total_txns",
        "alert_count",
    )
    assert [
        job.result().first()[column] for job, column in zip(jobs, count_columns)
    ] == [180] * 4 + [30]


def test_id_state_is_off_heap_and_recovers_from_changelog_checkpoints(
    spark, tmp_path, folder
):
    job = MonitorStream(spark, folder)
    source_dir = str(tmp_path / "in")
    template = Make(spark).batches({})
    runtime = spark._jvm.java.lang.Runtime.getRuntime()

    def ingest_and_measure_heap(num_ids: int) -> int:
        numbers = explode(sequence(lit(1), lit(num_ids)))
        df = template.withColumn("n", numbers).withColumn("transaction_id", F.hex("n"))
        df.drop("n").write.mode("append").parquet(source_dir)
        query = job.start(
            read_file_stream(spark, source_dir, template.schema),
            f"{folder}/no baseline",
        )
        query.awaitTermination()
        for state in query.lastProgress.stateOperators:
            assert "rocksdbSstFileSize" in state.customMetrics
        runtime.gc()
        return runtime.totalMemory() - runtime.freeMemory()

    # Storing these IDs on the heap would take more than 100 MB.
    baseline_heap = ingest_and_measure_heap(10)
    final_heap = ingest_and_measure_heap(300_000)
    assert final_heap - baseline_heap < 30 * 2**20
    assert_rows_equal(
        job.result().select("total_records", "failed_checks"), [(300_010, 1)]
    )
    suffixes = {path.suffix for path in Path(folder, "checkpoint", "state").rglob("*")}
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert not any("stateStore" in name for name in spark.conf.getAll)


def test_velocity_state_counts_each_transaction_in_one_daily_bucket(
    spark, deliver, folder
):
    job = VelocityStream(spark, folder)
    days = [1, 1, 2, 5, 7, 8, 8, 9, 13, 14, 14, 15, 20]
    rows = [
        {**row, "transaction_id": str(n)}
        for n, row in enumerate(make_transactions_on_days(*days))
    ]
    for batch in (rows[::2], rows[1::2]):
        job.start(deliver("txn_feed", *batch)).awaitTermination()
    window_counts = {
        start: sum(start <= n < start + 7 for n in days) for start in range(-6, 21)
    }
    assert_rows_equal(
        job.result(),
        [
            ("C1", day(n), day(n + 6), count)
            for n, count in window_counts.items()
            if count >= 5
        ],
    )

    state_rows = spark.read.format("statestore").load(f"{folder}/checkpoint").collect()
    daily_counts = [
        count for state_row in state_rows for count in state_row["value"] if count
    ]
    assert sorted(daily_counts) == sorted(Counter(days).values())


def test_many_updates_yield_one_transition_and_noop_updates_yield_none(
    spark, deliver, folder
):
    job = WorkloadStream(spark, folder)
    queue = Make(spark).alerts(*amounts(MAX_AMOUNT, 5))
    hot_key_updates = [
        {"changed_at": make_utc_timestamp(1), "status": f"step {n}"}
        for n in range(25_000)
    ]
    noop_updates = [
        {"alert_id": "A00002", "status": "Under Review"},
        {"alert_id": "?", "status": "Closed"},
    ]
    job.start(
        deliver("alert_updates", *hot_key_updates, *noop_updates), queue
    ).awaitTermination()
    assert_rows_equal(
        job.moves().select("status", "alert_count", "total_amount"),
        [("Under Review", -1, -MAX_AMOUNT), ("step 24999", 1, MAX_AMOUNT)],
    )


def test_deduplication_state_stores_each_id_once_across_files_and_restarts(
    spark, deliver, folder
):
    job = StructuringStream(spark, folder)
    for _ in range(2):
        streams = [
            deliver("txn_feed", *make_cash_deposits(9600, 9700, 9800)) for _ in range(4)
        ]
        query = job.start(streams[-1])
        query.awaitTermination()
    assert_rows_equal(job.result().select("txn_count"), [(3,)])

    operators = spark.read.format("state-metadata").load(f"{folder}/checkpoint")
    (dedup_operator,) = operators.filter("operatorName = 'dedupe'").collect()
    state = spark.read.load(
        f"{folder}/checkpoint", "statestore", operatorId=dedup_operator.operatorId
    )
    assert_rows_equal(state.select("key.*"), [("T00001",), ("T00002",), ("T00003",)])


def test_deduplicate_within_batches_avoids_shuffle_and_preserves_all_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'flood' WHEN 1 THEN string(id) END AS key"
    df = spark.range(60_000, numPartitions=2).selectExpr(
        key_expr, "nullif(id % 2, 0) AS part"
    )
    deduplicated = deduplicate_within_batches(df, ["key", "part"])
    assert "Exchange" not in get_physical_plan(deduplicated)

    key_counts = Counter(deduplicated.collect())
    assert key_counts.keys() == set(df.collect())
    num_arrow_batches = 60_000 // int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert max(key_counts.values()) <= num_arrow_batches
    assert deduplicate_within_batches(df.filter("key = 'none'"), ["key"]).isEmpty()


def test_deduplicate_within_batches_preserves_extreme_values(spark):
    df = spark.range(3).selectExpr(
        "id",
        "date_from_unix_date(int((id - 1) * 4000000)) AS dated",
        "timestamp_micros((id - 1) * 900000000000000001) AS posted",
        f"CAST(nullif(id - 1, 0) * {MAX_AMOUNT} AS decimal(18, 2)) AS amount",
        "repeat('é', int(id * 100000)) AS text",
    )
    deduplicated = deduplicate_within_batches(df, ["id"])
    assert deduplicated.count() == 3 and deduplicated.exceptAll(df).isEmpty()
