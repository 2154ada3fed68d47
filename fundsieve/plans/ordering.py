"""Row numbering that avoids shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fundsieve.plans.joins import broadcast_if_small, null_safe_join
from fundsieve.plans.scratch import materialize


def parse_sort_keys(sort_specs: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions. A leading ``-`` sorts descending."""
    return [
        desc(spec[1:]) if spec.startswith("-") else asc(spec) for spec in sort_specs
    ]


def get_top_rows(
    frame: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``row_no``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    row_no = row_number().over(Window.orderBy(*order_by)).alias("row_no")
    return frame.orderBy(*order_by).limit(limit).select(row_no, "*")


def number_rows(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers in column ``name``, restarting for each ``within`` group.

    This is a distributed ``row_number`` for groups of any size. Rows are range-partitioned, sorted
    and materialized with their position in the partition. Each position is then offset by the
    group's row count in earlier partitions. Rows that tie on ``order_by`` must be identical.
    """
    sort_keys = [*within, *order_by]
    indexed = materialize(
        frame.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = (
        indexed.groupBy("_range", *within)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select("_range", *within, (cumulative_rows - col("_last")).alias("_shift"))
    )
    with_offsets = null_safe_join(
        indexed, broadcast_if_small(offsets), ["_range", *within]
    )
    return with_offsets.select(
        *frame.columns, (col("_place") + col("_shift")).alias(name)
    )
