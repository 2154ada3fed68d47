"""Ingest the feed of unscreened transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from fundsieve.errors import VerificationError
from fundsieve.functions.arithmetic import or_zero
from fundsieve.operators.screening import assign_alerts, derive_alerts, screen_feed
from fundsieve.plans.frames import row_count, combine_summaries
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import materialize
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.schemas import ALERTS, TEXT, TRANSACTIONS, record
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable

_KEY = "transaction_id"
_TARGET_SCHEMA = record(*TRANSACTIONS, origin=TEXT)


def screen_feed_to_alerts(
    feed: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert screened transactions, queue alerts for newly flagged ones and return the queue."""
    spark = feed.sparkSession
    queue = AppendOnlyTable(spark, f"{folder}/alerts", ALERTS)
    screened_df = materialize(screen_feed(feed, policy))
    SnapshotTable(spark, f"{folder}/screened", TRANSACTIONS).upsert(screened_df, [_KEY])
    queue.append_new(assign_alerts(derive_alerts(screened_df), policy), [_KEY])
    return queue.read()


def upsert_feed(
    transactions: DataFrame,
    feed: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the screened feed into a table initialized from ``transactions``; return the table.

    ``origin`` is ``kept`` for unchanged initial rows, ``updated`` for overwritten initial rows and
    ``inserted`` for rows added by a feed. The result is written to a new folder, so an interrupted
    run cannot corrupt existing data.
    """
    target = SnapshotTable(feed.sparkSession, f"{folder}/transactions", _TARGET_SCHEMA)
    target.replace_once(transactions.withColumn("origin", lit("kept")), "start")
    before_df = target.read()

    matched_df = materialize(
        lookup_join(
            before_df.select(_KEY, "origin"),
            feed.select(_KEY).distinct(),
            _KEY,
            "left_semi",
        )
        .groupBy(_KEY)
        .agg(
            count("*").alias("old_rows"),
            bool_or(col("origin") != "inserted").alias("is_correction"),
        )
    )
    origin = when(col("is_correction"), "updated").otherwise("inserted")
    screened_df = (
        screen_feed(feed, policy)
        .join(matched_df, _KEY, "left")
        .withColumn("origin", origin)
    )
    upserts_df = materialize(screened_df.select(*_TARGET_SCHEMA.names))

    after_df = target.upsert(upserts_df, [_KEY])
    replaced_count, before_count, upserted_count, actual_count = combine_summaries(
        matched_df.agg(or_zero(F.sum("old_rows")).alias("replaced")),
        row_count(before_df, "before"),
        row_count(upserts_df, "written"),
        row_count(after_df, "after"),
    ).first()
    expected_count = before_count - replaced_count + upserted_count
    if actual_count != expected_count:
        raise VerificationError(
            f"the table has {actual_count} rows after the upsert, not {expected_count}"
        )
    return after_df
