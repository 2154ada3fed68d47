"""Scheduled job that refreshes the transactions, alert queue and risk scores together."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fundsieve.errors import VerificationError
from fundsieve.functions.arithmetic import null_to_false, or_zero
from fundsieve.functions.rules import is_open
from fundsieve.jobs.alert_queue import merge_alert_updates
from fundsieve.jobs.feed import upsert_feed
from fundsieve.operators.quality import quality_issues
from fundsieve.operators.risk import (
    COUNT_COLUMNS,
    RISK_RESULT_COLUMNS,
    customer_risk_scores,
)
from fundsieve.operators.screening import (
    assign_alerts,
    derive_alerts,
    flag_transactions,
)
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.frames import row_count, combine_summaries
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import ALERTS
from fundsieve.sources.outputs import (
    publish,
    publish_all,
    publish_manifest,
    read_published_tables,
)
from fundsieve.sources.tables import AppendOnlyTable
from fundsieve.sources.warehouse import Book


class RefreshResult(NamedTuple):
    """Output tables of a completed refresh."""

    transactions: DataFrame
    queue: DataFrame
    scores: DataFrame
    quality_issues: DataFrame


def refresh_book(
    base_tables: Book,
    feed: DataFrame,
    alert_updates: DataFrame,
    folder: str,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> RefreshResult:
    """Merge a feed and alert updates into the tables in ``folder``, seeded from ``base_tables``.

    Creates an alert for each flagged feed transaction that has none; updates never modify these
    alerts. The scores show each customer's change relative to ``base_tables``. Feeds and updates
    can be split across runs, arrive out of order, or be replayed. The manifest is written last, so
    a run's tables become visible atomically.
    """
    spark = feed.sparkSession
    transactions, merged_alerts = run_together(
        spark,
        partial(upsert_feed, base_tables.transactions, feed, folder, policy),
        partial(
            merge_alert_updates, base_tables.alerts, alert_updates, f"{folder}/updates"
        ),
    )
    new_alerts = _raise_alerts(
        transactions, base_tables.alerts, f"{folder}/new_alerts", policy
    )
    queue = publish(
        merged_alerts.select(*ALERTS.names).unionByName(new_alerts), f"{folder}/queue"
    )

    scores = _compare_risk_scores(
        base_tables,
        Book(base_tables.customers, transactions, queue),
        new_alerts,
        policy,
    )
    issues = quality_issues(base_tables.customers, transactions, run_date)
    run_together(
        spark,
        partial(_verify_alert_queue, flag_transactions(feed, policy), queue),
        partial(publish_all, {"scores": scores, "quality_issues": issues}, folder),
    )
    publish_manifest(spark, folder, RefreshResult._fields, run_date=run_date)
    return load_last_refresh(spark, folder)


def load_last_refresh(spark: SparkSession, folder: str) -> RefreshResult:
    """Load the tables published by the last completed refresh."""
    return RefreshResult(*read_published_tables(spark, folder, RefreshResult._fields))


def _raise_alerts(
    transactions: DataFrame, existing_alerts: DataFrame, folder: str, policy: Policy
) -> DataFrame:
    """Append any missing alerts and return all alerts raised so far.

    Alerts are derived from the transactions table, so the feed of an interrupted run is covered.
    """
    alert_table = AppendOnlyTable(transactions.sparkSession, folder, ALERTS)
    candidates = derive_alerts(transactions.filter("origin <> 'kept'")).join(
        existing_alerts.select("transaction_id").distinct(),
        "transaction_id",
        "left_anti",
    )
    alert_table.append_new(assign_alerts(candidates, policy), ["transaction_id"])
    return alert_table.read()


def _compare_risk_scores(
    before: Book, after: Book, new_alerts: DataFrame, policy: Policy
) -> DataFrame:
    def count_by_customer(alerts: DataFrame, count_col: str) -> DataFrame:
        return alerts.groupBy("customer_id").agg(count("*").alias(count_col))

    previous_scores = customer_risk_scores(before, policy).select(
        "customer_id", *RISK_RESULT_COLUMNS
    )
    return (
        customer_risk_scores(after, policy)
        .join(
            previous_scores.toDF("customer_id", "previous_score", "previous_tier"),
            "customer_id",
        )
        .join(count_by_customer(new_alerts, "new_alerts"), "customer_id", "left")
        .join(
            count_by_customer(after.alerts.filter(is_open()), "open_alerts"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            *COUNT_COLUMNS,
            *RISK_RESULT_COLUMNS,
            "previous_score",
            "previous_tier",
            null_to_false(col("risk_tier") != col("previous_tier")).alias(
                "tier_changed"
            ),
            *(or_zero(name).alias(name) for name in ("new_alerts", "open_alerts")),
        )
    )


def _verify_alert_queue(screened: DataFrame, queue: DataFrame) -> None:
    flagged_ids, alerted_ids = (
        df.select("transaction_id").distinct()
        for df in (screened.filter("is_flagged"), queue)
    )
    missing_count, duplicate_count = combine_summaries(
        row_count(
            flagged_ids.join(alerted_ids, "transaction_id", "left_anti"), "unalerted"
        ),
        row_count(queue.groupBy("alert_id").count().filter("count > 1"), "repeated"),
    ).first()
    if missing_count or duplicate_count:
        raise VerificationError(
            f"{missing_count} flagged transactions have no alert, and {duplicate_count} alert ids repeat"
        )
