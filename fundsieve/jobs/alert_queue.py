"""Sync the persisted alert queue with analyst updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fundsieve.operators.alert_history import alert_versions
from fundsieve.operators.alerts import apply_changes, latest_changes
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.joins import lookup_join, prefilter_by_keys
from fundsieve.plans.scratch import materialize
from fundsieve.schemas import ALERT_UPDATES, ALERTS, BIGINT, record
from fundsieve.sources.outputs import publish
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable

_QUEUE_SCHEMA = record(*ALERTS, update_count=BIGINT)


def merge_alert_updates(
    alerts: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Merge ``updates`` into a queue initialized from ``alerts`` and return the queue.

    Each update is appended to a ledger exactly once, and the alerts referenced in this run are
    rebuilt from all their ledger entries. Updates can therefore arrive out of order, across
    multiple runs or more than once. Updates for unknown alerts are quarantined.
    """
    spark = alerts.sparkSession
    queue = SnapshotTable(spark, f"{folder}/queue", _QUEUE_SCHEMA)
    initial_df = alerts.withColumn("update_count", lit(0).cast(BIGINT))
    _, ledger_df = run_together(
        spark,
        partial(queue.replace_once, initial_df, "start"),
        partial(_append_to_ledger, updates, folder),
    )

    current_df = queue.read().drop("update_count")
    updated_ids = updates.select("alert_id").distinct()
    changes = latest_changes(
        prefilter_by_keys(ledger_df, updated_ids), count("*").alias("update_count")
    )
    rebuilt_df = materialize(
        apply_changes(current_df, changes.join(updated_ids, "alert_id"), "inner")
    )
    merged_df, _ = run_together(
        spark,
        partial(queue.upsert, rebuilt_df, ["alert_id"]),
        partial(_quarantine_unmatched_updates, updates, current_df, folder),
    )
    return merged_df


def record_alert_history(
    alerts: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Ingest ``updates``, then publish and return the full version history of every alert.

    The history is rebuilt from the full update ledger, so late-arriving updates are placed in
    chronological order. Updates for unknown alerts are quarantined.
    """
    ledger_df, _ = run_together(
        alerts.sparkSession,
        partial(_append_to_ledger, updates, folder),
        partial(_quarantine_unmatched_updates, updates, alerts, folder),
    )
    return publish(alert_versions(alerts, ledger_df), f"{folder}/history")


def get_transaction_alert_history(
    spark: SparkSession, folder: str, transaction_id: str
) -> DataFrame:
    """Return the stored alert versions for a transaction, or no rows if the id is unknown."""
    history_df = SnapshotTable(spark, f"{folder}/history").read()
    return history_df.filter(col("transaction_id") == transaction_id)


def _append_to_ledger(updates: DataFrame, folder: str) -> DataFrame:
    ledger = AppendOnlyTable(updates.sparkSession, f"{folder}/ledger")
    ledger.append_new(updates.drop("note_text").distinct(), ["update_id"])
    return ledger.read()


def _quarantine_unmatched_updates(
    updates: DataFrame, alerts: DataFrame, folder: str
) -> None:
    unmatched_df = lookup_join(
        updates, alerts.select("alert_id"), "alert_id", "left_anti"
    )
    quarantine = AppendOnlyTable(
        updates.sparkSession, f"{folder}/quarantine", ALERT_UPDATES
    )
    quarantine.append_new(unmatched_df.distinct(), ["update_id"])
