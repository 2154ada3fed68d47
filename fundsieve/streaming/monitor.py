"""Streaming data quality and drift monitoring for incoming batches."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from fundsieve.jobs.monitor import load_baseline, report_table
from fundsieve.operators.baseline import NO_BASELINE
from fundsieve.operators.drift import drift_aggregates, build_reports_from_metrics
from fundsieve.operators.quality import error_count_aggregates
from fundsieve.plans.frames import stack
from fundsieve.plans.scratch import temporary_table
from fundsieve.sources.tables import SnapshotTable
from fundsieve.streaming.copies import deduplicate_stream
from fundsieve.streaming.job import StreamJob

_KEY_COLUMNS = ("batch_id", "transaction_id")


class MonitorStream(StreamJob):
    """Maintains one quality and drift report per incoming batch.

    A large batch spans many files and therefore several micro-batches. The state holds each
    batch's running counters, bucket counts and transaction IDs.
    """

    @cached_property
    def _reports(self) -> SnapshotTable:
        return report_table(self.spark, self.folder)

    def start(self, batches: DataFrame, baseline_folder: str) -> StreamingQuery:
        """Start monitoring a stream of batch rows against the baseline in ``baseline_folder``."""
        baseline = load_baseline(self.spark, baseline_folder) or NO_BASELINE

        def upsert_reports(df: DataFrame, _: int) -> None:
            with temporary_table(self.spark, df) as updated_totals:
                id_counts = updated_totals.filter("counts_ids").select(
                    "batch_id", "distinct_ids"
                )
                row_metrics = updated_totals.filter("NOT counts_ids").drop(
                    "distinct_ids"
                )
                metrics = row_metrics.join(id_counts, "batch_id")
                reports = build_reports_from_metrics(
                    metrics, baseline, datetime.now(UTC), self.policy
                )
                self._reports.upsert(reports, ["batch_id"])

        # A stream can be aggregated only once, so each batch's new IDs form a second group. Rows
        # with a null ID ensure that both groups are emitted together, even if no ID is new.
        new_ids = deduplicate_stream(batches.select(*_KEY_COLUMNS), _KEY_COLUMNS)
        combined_df = stack(
            batches.withColumn("counts_ids", lit(False)),
            stack(new_ids, batches.select("batch_id")).withColumn(
                "counts_ids", lit(True)
            ),
        )
        totals = combined_df.groupBy("batch_id", "counts_ids").agg(
            *error_count_aggregates(batches),
            *drift_aggregates(baseline),
            count("transaction_id").alias("distinct_ids"),
        )
        return self._on_each_delivery(totals, "update", upsert_reports)

    def result(self) -> DataFrame:
        """Return the current reports."""
        return self._reports.read()
