"""Streaming jobs for alert generation and alert queue metrics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fundsieve.functions.arithmetic import or_zero
from fundsieve.functions.rules import is_high_value
from fundsieve.operators.alerts import (
    alert_kpis,
    analyst_workload,
    apply_workload_deltas,
)
from fundsieve.operators.risk import RISK_RESULT_COLUMNS
from fundsieve.operators.screening import (
    assign_alerts,
    derive_alerts,
    flag_transactions,
)
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.scratch import temporary_table
from fundsieve.plans.sizes import is_broadcastable
from fundsieve.schemas import ALERTS
from fundsieve.sources.change_feed import ChangeFeed
from fundsieve.sources.outputs import publish
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable
from fundsieve.streaming.copies import deduplicate_stream
from fundsieve.streaming.job import StreamJob, log_delivery
from fundsieve.streaming.moves import (
    GROUP_COLUMNS,
    WORKLOAD_DELTAS_SCHEMA,
    compute_workload_deltas,
)


class AlertStream(StreamJob):
    """Creates and assigns exactly one alert per flagged transaction in the feed.

    Screening runs before deduplication, so the state holds only the IDs of flagged transactions.
    """

    @cached_property
    def _alerts(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/alerts", ALERTS)

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start the query on a stream of unscreened transactions."""
        new_alerts = deduplicate_stream(
            derive_alerts(flag_transactions(feed, self.policy))
        )
        alerts = assign_alerts(new_alerts, self.policy)
        return self._on_each_delivery(
            alerts, "append", partial(log_delivery, self._alerts)
        )

    def result(self) -> DataFrame:
        """Return the alerts created so far."""
        return self._alerts.read()


class HighValueStream(StreamJob):
    """Emits one notification per high-value transaction, with the customer's stored risk score."""

    @cached_property
    def _notices(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/notices")

    def start(
        self,
        feed: DataFrame,
        scores: DataFrame,
        on_stored: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Write the customer ``scores``, then start the query on a stream of transactions.

        ``on_stored`` is called with each micro-batch ID as soon as its notifications are committed.
        """
        scores = publish(
            scores.select("customer_id", *RISK_RESULT_COLUMNS), f"{self.folder}/scores"
        )
        output_columns = (
            "transaction_id",
            "customer_id",
            "transaction_date",
            "amount_cad",
        )

        def write_notifications(df: DataFrame, batch_id: int) -> None:
            # The micro-batch may be read only once, but a non-broadcast join samples it first.
            batch_context = (
                nullcontext(df)
                if is_broadcastable(scores)
                else temporary_table(self.spark, df)
            )
            with batch_context as batch_df:
                notifications = lookup_join(batch_df, scores, "customer_id").select(
                    *output_columns,
                    *RISK_RESULT_COLUMNS,
                    lit(batch_id).cast("bigint").alias("delivery"),
                )
                log_delivery(self._notices, notifications, batch_id)
            if on_stored:
                on_stored(batch_id)

        high_value = feed.filter(is_high_value(self.policy)).select(*output_columns)
        return self._on_each_delivery(
            deduplicate_stream(high_value), "append", write_notifications
        )

    def result(self) -> DataFrame:
        """Return the notifications so far, with the micro-batch ID in the ``delivery`` column."""
        return self._notices.read()


class AlertKpiStream(StreamJob):
    """Publishes the four alert queue KPIs after each micro-batch of new alerts."""

    @cached_property
    def _figures(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/figures")

    def start(self, alerts: DataFrame) -> StreamingQuery:
        """Start the query on a stream of alerts. The state is a single row of running totals."""
        kpis = alert_kpis(alerts, self.policy)
        return self._on_each_delivery(
            kpis, "complete", lambda batch_df, _: self._figures.replace(batch_df)
        )

    def result(self) -> DataFrame:
        """Return the current KPIs."""
        return self._figures.read()


class WorkloadStream(StreamJob):
    """Publishes each analyst's workload after each micro-batch of alert updates."""

    @cached_property
    def _workload(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/workload")

    @cached_property
    def _moves(self) -> ChangeFeed:
        return ChangeFeed(self.spark, f"{self.folder}/moves", WORKLOAD_DELTAS_SCHEMA)

    def start(self, updates: DataFrame, queue: DataFrame) -> StreamingQuery:
        """Start the query on a stream of updates to ``queue``, which is read on the first run only.

        The state holds each alert's amount, status and assignee. The stream emits signed deltas,
        and each micro-batch applies only its own deltas to the latest workload snapshot.
        """
        initial_workload = self._workload.replace_once(analyst_workload(queue), "start")
        (queue_size,) = initial_workload.agg(or_zero(F.sum("alert_count"))).first()

        def update_workload(deltas: DataFrame, batch_id: int) -> None:
            self._moves.record(deltas, batch_id)
            workload = apply_workload_deltas(
                self._workload.read(), self._moves.of_delivery(batch_id)
            )
            self._workload.replace_once(workload, f"delivery-{batch_id}")

        queue_stream = self._as_stream(
            queue.select("alert_id", "amount_cad", *GROUP_COLUMNS), "queue"
        )
        deltas = compute_workload_deltas(updates, queue_stream, queue_size)
        return self._on_each_delivery(deltas, "append", update_workload)

    def result(self) -> DataFrame:
        """Return the current workload."""
        return self._workload.read()

    def moves(self, after: int = -1) -> DataFrame:
        """Return the per-alert workload deltas whose ``delivery`` is greater than ``after``."""
        return self._moves.read(after)
