"""Measure the latency from file arrival to alert for high-value transactions."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from fundsieve.functions.arithmetic import or_zero
from fundsieve.functions.dates import utc_date
from fundsieve.plans.frames import create_local_df, combine_summaries
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import BIGINT, TEXT, record
from fundsieve.sources.filesystem import Folder
from fundsieve.sources.outputs import publish, publish_all
from fundsieve.streaming.alerts import HighValueStream
from fundsieve.streaming.sources import read_file_stream

TARGET_MS = 1_000

_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}


def measure_alert_latency(
    feed: DataFrame,
    scores: DataFrame,
    folder: str,
    num_deliveries: int = 6,
    pause_seconds: float = 1.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay the feed into a running high-value stream and return daily alert latency metrics.

    Files are delivered at a fixed interval even if the stream lags, so latency includes queue time.
    Writes ``alert_log``, the derived ``daily_report``, and a ``run_report`` with the delivery
    count, size and interval to ``folder``. Each run starts a new streaming query.
    """
    if num_deliveries < 1 or pause_seconds < 0:
        raise ValueError(
            "the feed needs at least one delivery, and a pause cannot be negative"
        )
    spark = feed.sparkSession
    run_path = f"{folder}/run-{uuid.uuid4().hex}"
    now = _make_monotonic_clock()
    feed.write.option("maxRecordsPerFile", ceil(feed.count() / num_deliveries)).parquet(
        f"{run_path}/staged"
    )
    staging = Folder(spark, f"{run_path}/staged")
    inbox = Folder(spark, f"{run_path}/inbox")
    files = [name for name in staging.children() if name.endswith(".parquet")]
    inbox.create()

    job = HighValueStream(spark, run_path, policy, every="0 seconds")
    commits = []
    arrivals = []
    stream = read_file_stream(spark, f"{run_path}/inbox", feed.schema)
    query = job.start(
        stream, scores, on_stored=lambda batch_id: commits.append((batch_id, now()))
    )
    try:
        query.processAllAvailable()
        for delivery_index in range(min(num_deliveries, len(files))):
            time.sleep(pause_seconds if delivery_index else 0)
            for name in files[delivery_index::num_deliveries]:
                arrivals.append((name, delivery_index, now()))
                staging.move(name, inbox)
        query.processAllAvailable()
    finally:
        query.stop()

    delivered = spark.read.schema(feed.schema).parquet(f"{run_path}/inbox")
    delivered = delivered.select(
        "transaction_id", "posted_at", col("_metadata.file_name").alias("file")
    )
    arrival_times = _create_timestamped_df(
        spark, arrivals, record(file=TEXT, sent_in=BIGINT, arrived_at=BIGINT)
    )
    delivered = lookup_join(delivered, arrival_times, "file", "inner")
    transactions = materialize(
        delivered.groupBy(
            "transaction_id", utc_date("posted_at").alias("posted_day")
        ).agg(F.min("arrived_at").alias("arrived_at"))
    )
    commit_times = _create_timestamped_df(
        spark, commits, record(delivery=BIGINT, readable_at=BIGINT)
    )
    alerts = lookup_join(job.result(), commit_times, "delivery").join(
        transactions, "transaction_id"
    )
    latency = _elapsed_ms(col("arrived_at"), col("readable_at"))
    alert_log = publish(alerts.withColumn("latency_ms", latency), f"{folder}/alert_log")

    latencies = transactions.join(
        alert_log.select("transaction_id", "latency_ms"), "transaction_id", "left"
    )
    reports = {
        "daily_report": compute_latency_metrics(latencies, ["posted_day"]),
        "run_report": combine_summaries(
            compute_latency_metrics(latencies), _compute_delivery_metrics(delivered)
        ),
    }
    return publish_all(reports, folder)["daily_report"]


def compute_latency_metrics(
    transactions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and nearest-rank percentiles of ``latency_ms`` (null if there is no alert).

    Alerts from the same file have the same latency, so the window runs over few distinct values.
    """
    latency = col("latency_ms")
    window = Window.partitionBy(*group_cols)
    running_total = F.sum("alerts").over(window.orderBy(latency))
    total = F.sum("alerts").over(window)

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, latency))

    return (
        transactions.groupBy(*group_cols, latency)
        .agg(count("*").alias("transactions"), count(latency).alias("alerts"))
        .withColumns({"so_far": running_total, "total": total})
        .groupBy(*group_cols)
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in ("transactions", "alerts")),
            *(
                percentile(percent).alias(name)
                for name, percent in _PERCENTILES.items()
            ),
            or_zero(F.sum(when(latency < TARGET_MS, col("alerts")))).alias(
                "sub_second_alerts"
            ),
        )
    )


def _compute_delivery_metrics(delivered: DataFrame) -> DataFrame:
    duration = _elapsed_ms(F.min("arrived_at"), F.max("arrived_at"))
    return (
        delivered.groupBy("sent_in")
        .agg(count("*").alias("rows"), F.min("arrived_at").alias("arrived_at"))
        .agg(
            count("*").alias("deliveries"),
            avg("rows").alias("rows_per_delivery"),
            try_divide(duration, count("*") - 1).alias("ms_between_deliveries"),
        )
    )


def _make_monotonic_clock() -> Callable[[], int]:
    """Return a monotonic clock that reports microseconds since the Unix epoch."""
    offset = time.time_ns() - time.monotonic_ns()
    return lambda: (offset + time.monotonic_ns()) // 1_000


def _create_timestamped_df(
    spark: SparkSession, rows: list[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame, converting its last column from epoch microseconds to a timestamp."""
    timestamp_col = schema.names[-1]
    return create_local_df(spark, rows, schema).withColumn(
        timestamp_col, timestamp_micros(timestamp_col)
    )


def _elapsed_ms(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1_000
