"""Batch range-count queries answered with a single aggregation of the table.

A range is a date interval and a minimum amount. Each amount is first assigned a grade, the number
of range minimums it meets, which reduces the table to counts by day and grade. These counts are
summed into the nodes of a binary indexed tree over the grades (Fenwick, 1994), with a prefix sum
over the days for each node. Each range is then joined to a few nodes at its two date endpoints.
This avoids a cross join, and each window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    lit,
    row_number,
    shiftleft,
    shiftright,
    when,
)

from fundsieve.functions.arithmetic import or_zero
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.quantiles import log_band_index
from fundsieve.plans.scratch import materialize_and_count, materialize

# Exclusive bound on the absolute band index of any decimal(18,2) amount.
_OUTER_BAND = 9_500


def in_range() -> Column:
    """Return the join condition that a row's ``day`` and ``grade`` fall within a range."""
    return expr("day BETWEEN first_day AND last_day AND grade >= min_grade")


class RangeCounter:
    """Counts rows per range, given a single-column DataFrame of the ranges' minimum amounts."""

    def __init__(self, min_amounts: DataFrame) -> None:
        intervals = _steps(min_amounts.toDF("_low").dropna().distinct())
        self._steps, self._top_grade = materialize_and_count(
            materialize, intervals, where=isnotnull("_low")
        )

    def graded(self, df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
        """Add each row's grade: the number of minimums at or below its amount, or 0 if it is null.

        Each row is joined only to the intervals in its own logarithmic band.
        """
        value = col(amount_col)
        low = col("_low")
        high = col("_high")
        banded = df.withColumn(
            "_band", coalesce(log_band_index(amount_col), lit(-_OUTER_BAND))
        )
        return (
            lookup_join(banded, self._steps, "_band", "inner")
            .filter((low.isNull() | (value >= low)) & (high.isNull() | (value < high)))
            .select(*df.columns, col("_grade").alias(output_col))
        )

    def count(
        self, histogram: DataFrame, ranges: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``matches`` to each range: the number of rows within it that share its ``keys``.

        ``histogram`` holds the number of ``rows`` per ``day`` and ``grade``. ``ranges`` must be
        distinct and have ``first_day``, ``last_day`` and ``min_grade``. A range with reversed
        dates is empty. Keys must not be null.
        """
        day_before_start = col("first_day") - 1
        signed_endpoints = (
            greatest("last_day", day_before_start),
            lit(1),
            day_before_start,
            lit(-1),
        )
        join_keys = [*keys, "node", "day"]
        endpoint_cols = F.stack(lit(2), *signed_endpoints).alias("day", "sign")
        endpoints = self._at_nodes(ranges, _covering_block).select("*", endpoint_cols)
        query_points = endpoints.select(*join_keys, lit(True).alias("is_asked"))
        running_total = F.sum("rows").over(
            Window.partitionBy(*keys, "node").orderBy("day")
        )
        prefix_sums = (
            stack(self._at_nodes(histogram, _containing_block), query_points)
            .groupBy(*join_keys)
            .agg(F.sum("rows").alias("rows"), F.max("is_asked").alias("is_asked"))
            .withColumn("so_far", or_zero(running_total))
            .filter("is_asked")
        )
        return (
            endpoints.join(prefix_sums, join_keys)
            .groupBy(*ranges.columns)
            .agg(F.sum(col("sign") * col("so_far")).alias("matches"))
        )

    def _at_nodes(
        self, df: DataFrame, node_for_bit: Callable[[int], Column]
    ) -> DataFrame:
        max_node = self._top_grade + 1
        nodes = array(*map(node_for_bit, range(max_node.bit_length())))
        return df.withColumn("node", explode(nodes)).filter(col("node") <= max_node)


# If grade >= min_grade, grade + 1 and min_grade share exactly one node, at their highest differing bit.
def _containing_block(bit: int) -> Column:
    high_bits = shiftright(col("grade") + 1, bit)
    return when(high_bits % 2 == 1, shiftleft(high_bits, bit))


def _covering_block(bit: int) -> Column:
    high_bits = shiftright("min_grade", bit)
    return when(high_bits % 2 == 0, shiftleft(high_bits + 1, bit))


def _steps(min_amounts: DataFrame) -> DataFrame:
    """Split each band at its minimums into ``[_low, _high)`` intervals. Null means unbounded."""
    bands = min_amounts.sparkSession.range(
        -_OUTER_BAND, _OUTER_BAND, numPartitions=1
    ).toDF("_band")
    lower_bounds = stack(min_amounts.withColumn("_band", log_band_index("_low")), bands)
    grade_offset = F.sum("count").over(Window.orderBy("_band")) - col("count")
    band_counts = lower_bounds.groupBy("_band").agg(F.count("_low").alias("count"))
    band_window = Window.partitionBy("_band").orderBy("_low")
    return lower_bounds.join(
        broadcast(band_counts.select("_band", grade_offset.alias("lower"))), "_band"
    ).select(
        "_band",
        "_low",
        lead("_low").over(band_window).alias("_high"),
        (col("lower") + row_number().over(band_window) - 1).alias("_grade"),
    )
