"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundsieve.plans.concurrency import run_together
from fundsieve.policy import DEFAULT_POLICY, Policy
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable
from fundsieve.streaming.state import off_heap_state


@dataclass
class StreamJob:
    """A job that stores its tables and checkpoint in ``folder`` and resumes from them on restart.

    If ``every`` is set to a trigger interval (such as ``"30 seconds"``), the job runs until
    stopped. Otherwise it processes all available data and terminates.
    """

    spark: SparkSession
    folder: str
    policy: Policy = DEFAULT_POLICY
    every: str | None = None

    def _on_each_delivery(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
        checkpoint: str = "checkpoint",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its ID.

        The callback must be idempotent. After a stateful operator it must also read all rows
        exactly once, because reading them commits the state.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with off_heap_state(stream.sparkSession):
            return (
                stream.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{self.folder}/{checkpoint}")
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )

    def _as_stream(self, table: DataFrame, name: str) -> DataFrame:
        """Convert a static table to a stream that emits all rows in the job's first micro-batch.

        Aggregating it with the live rows loads it into the state, so it is never rescanned.
        """
        snapshot = SnapshotTable(self.spark, f"{self.folder}/{name}")
        snapshot.replace_once(table, "start")
        return self.spark.readStream.schema(table.schema).parquet(snapshot.location())


class QueryGroup:
    """Manages a job's streaming queries as a single query."""

    def __init__(self, spark: SparkSession, *queries: StreamingQuery) -> None:
        self._together = partial(run_together, spark)
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""

        def await_query(query: StreamingQuery) -> None:
            try:
                query.awaitTermination()
            except Exception:
                self.stop()
                raise

        self._together(*(partial(await_query, query) for query in self.queries))

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        self._together(*(query.processAllAvailable for query in self.queries))

    def stop(self) -> None:
        """Stop all queries."""
        self._together(*(query.stop for query in self.queries))


def log_delivery(log: AppendOnlyTable, rows: DataFrame, delivery: int) -> DataFrame:
    """Idempotently append the micro-batch with ID ``delivery`` and return the committed rows."""
    label = f"delivery-{delivery}"
    if log.has(label):
        # A replayed micro-batch is already written, but must be read to commit the stream's state.
        rows.write.format("noop").mode("append").save()
    return log.append_once(rows, label)
