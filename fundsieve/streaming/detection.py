"""Structuring and velocity detection on the live feed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from fundsieve.functions.dates import utc_date
from fundsieve.functions.rules import is_structuring_hit
from fundsieve.operators.structuring import summarize_structuring_activity
from fundsieve.operators.velocity import find_bursts_in_panes, aggregate_daily_panes
from fundsieve.schemas import BIGINT, DATE, MONEY, MONEY_TOTAL, TEXT, record
from fundsieve.sources.change_feed import ChangeFeed
from fundsieve.sources.tables import AppendOnlyTable
from fundsieve.streaming.copies import deduplicate_stream
from fundsieve.streaming.job import QueryGroup, StreamJob, log_delivery

_VELOCITY_COLUMNS = ("transaction_id", "customer_id", "transaction_date")
_SUSPECTS_SCHEMA = record(
    customer_id=TEXT,
    txn_count=BIGINT,
    total_amount=MONEY_TOTAL,
    avg_amount=MONEY,
    first_txn=DATE,
    last_txn=DATE,
)
_BURSTS_SCHEMA = record(
    customer_id=TEXT, window_start=DATE, window_end=DATE, txn_count=BIGINT
)


class StructuringStream(StreamJob):
    """Incrementally updates the list of structuring suspects.

    The state holds the matching transaction IDs and each customer's count, sum and date range.
    """

    @cached_property
    def _suspects(self) -> ChangeFeed:
        return ChangeFeed(self.spark, f"{self.folder}/suspects", _SUSPECTS_SCHEMA)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of transactions that may contain duplicates."""
        hits = feed.filter(is_structuring_hit(self.policy))
        unique_hits = deduplicate_stream(
            hits.select(*_VELOCITY_COLUMNS, "transaction_type", "amount_cad")
        )
        suspects = summarize_structuring_activity(unique_hits, self.policy)
        return self._on_each_delivery(suspects, "update", self._suspects.record)

    def result(self) -> DataFrame:
        """Return the current suspects."""
        return self._suspects.latest("customer_id")


@dataclass
class VelocityStream(StreamJob):
    """Updates burst windows, accepting rows dated up to ``max_days_late`` days before posting.

    The state holds the transaction IDs and one count per customer and day. Each micro-batch emits
    the daily counts around the days it updates, and window totals are computed from those counts.
    """

    max_days_late: int = 30

    @cached_property
    def _set_aside(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/set_aside")

    @cached_property
    def _bursts(self) -> ChangeFeed:
        return ChangeFeed(self.spark, f"{self.folder}/bursts", _BURSTS_SCHEMA)

    def start(self, feed: DataFrame) -> QueryGroup:
        """Start the burst and quarantine queries on a feed that may contain duplicates."""
        checked_df = feed.withColumn("problem", self._problem())
        valid_df = deduplicate_stream(
            checked_df.filter(isnull("problem")).select(*_VELOCITY_COLUMNS)
        )
        invalid_df = deduplicate_stream(checked_df.filter(isnotnull("problem")))
        write_quarantine = partial(log_delivery, self._set_aside)

        def record_bursts(panes: DataFrame, batch_id: int) -> None:
            self._bursts.record(find_bursts_in_panes(panes, self.policy), batch_id)

        return QueryGroup(
            self.spark,
            self._on_each_delivery(
                aggregate_daily_panes(valid_df, self.policy), "update", record_bursts
            ),
            self._on_each_delivery(
                invalid_df, "append", write_quarantine, "set_aside_checkpoint"
            ),
        )

    def result(self) -> DataFrame:
        """Return the bursts detected so far, including windows that are still open."""
        return self._bursts.latest("customer_id", "window_start")

    def set_aside(self) -> DataFrame:
        """Return the quarantined transactions, deduplicated, with the reason in ``problem``."""
        return self._set_aside.read()

    def _problem(self) -> Column:
        days_late = datediff(utc_date("posted_at"), "transaction_date")
        return (
            when(isnull("customer_id"), "no_customer")
            .when(days_late.isNull(), "undated")
            .when(days_late < 0, "future_dated")
            .when(days_late > self.max_days_late, "late")
        )
