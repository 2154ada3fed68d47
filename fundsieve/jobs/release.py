"""Data quality gate that validates incoming batches before releasing them downstream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from fundsieve.operators.quality import GATE_ASSERTIONS, release_decisions
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.joins import broadcast_if_small
from fundsieve.sources.outputs import publish
from fundsieve.sources.tables import AppendOnlyTable


def release_batches(batches: DataFrame, manifests: DataFrame, folder: str) -> DataFrame:
    """Publish the batches that pass the quality gate, record failures, and return the decisions.

    All newly released batches are written in one commit, so each batch is published atomically.
    """
    spark = batches.sparkSession
    released_table = AppendOnlyTable(spark, f"{folder}/released")
    held_table = AppendOnlyTable(spark, f"{folder}/held")
    decisions = publish(release_decisions(batches, manifests), f"{folder}/decisions")

    pending_ids = decisions.filter("released").select("batch_id")
    if released_table.exists():
        # Each run indexes only the previous commit's batch ids, to avoid rescanning released rows.
        index_table = AppendOnlyTable(spark, f"{folder}/released_ids")
        last_commit_ids = released_table.last_commit().select("batch_id").distinct()
        index_table.append_once(last_commit_ids, f"commit-{released_table.version()}")
        pending_ids = pending_ids.join(index_table.read(), "batch_id", "left_anti")
    failed_assertions = array_compact(
        array(*(when(~col(name), name) for name in GATE_ASSERTIONS))
    )
    held_batches = decisions.filter(~col("released")).withColumn(
        "failed_assertions", failed_assertions
    )
    run_together(
        spark,
        partial(
            released_table.append,
            batches.join(broadcast_if_small(pending_ids), "batch_id", "left_semi"),
        ),
        partial(held_table.append_new, held_batches, ["batch_id", "failed_assertions"]),
    )
    return decisions
