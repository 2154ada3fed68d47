"""Join-based pagination that returns one sorted page for each range query in a batch.

The table is bucketed into slices by sort key, and one scan counts each range's matches per slice.
Running totals identify the candidate slices that overlap each page, and a second scan joins the
rows to those candidates. If a candidate still has too many matches to sort per range, the
candidate rows are sorted once for all ranges and narrowed to progressively smaller blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from fundsieve.plans.buckets import with_bucket
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.ordering import number_rows
from fundsieve.plans.range_counts import RangeCounter, in_range
from fundsieve.plans.scratch import materialize_and_count, materialize
from fundsieve.plans.sizes import get_shuffle_partitions

SORTED_ROWS = 16_384

_MAX_SLICES = 1_024
_SAMPLES_PER_SLICE = 16
_FAN_OUT = 64


def in_slices(table: DataFrame, key: str) -> DataFrame:
    """Add a ``slice`` index by range-bucketing ``key``, which must be a non-null string column.

    Boundaries come from a bounded sample. They affect pagination cost but not its results.
    """
    row_count = max(table.count(), 1)
    sample_size = min(4 * row_count // SORTED_ROWS, _MAX_SLICES) * _SAMPLES_PER_SLICE
    sample = (
        table.select(key)
        .sample(min(sample_size / row_count, 1.0), seed=0)
        .orderBy(key)
        .take(2 * sample_size)
    )
    boundaries = {"", *(boundary for (boundary,) in sample[::_SAMPLES_PER_SLICE])}
    return with_bucket(table, key, sorted(boundaries), "slice")


def paginate_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    counter: RangeCounter,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return up to ``size`` matches per ``range_id``, starting at offset ``skipped``.

    Rows match ranges as in :meth:`RangeCounter.count`, and must already be bucketed by
    :func:`in_slices` on the first ``order_by`` column. The result has ``range_id``, ``row_no``
    and the ``order_by`` columns.
    """
    candidates, oversized_count = _claims(
        rows, ranges.withColumn("before", lit(0)), counter, keys, "slice"
    )
    keys = [*keys, "slice"]
    if oversized_count:
        candidate_rows = materialize(_join_ranges(rows, candidates, keys, "left_semi"))
        rows = materialize(
            number_rows(candidate_rows, order_by, "position", within=keys)
        )
        (max_position,), block_size = rows.agg(F.max("position")).first(), SORTED_ROWS
        while block_size < max_position:
            block_size *= _FAN_OUT
        candidates = candidates.withColumn("block", lit(0).cast("long"))
        while block_size > SORTED_ROWS:
            rows = rows.withColumn("parent", expr(f"(position - 1) DIV {block_size}"))
            block_size //= _FAN_OUT
            rows = rows.withColumn("block", expr(f"(position - 1) DIV {block_size}"))
            parents = candidates.drop("parent").withColumnRenamed("block", "parent")
            candidates, _ = _claims(rows, parents, counter, [*keys, "parent"], "block")
        keys.append("block")

    local_row_no = row_number().over(
        Window.partitionBy("range_id", *keys).orderBy(*order_by)
    )
    return (
        _join_ranges(rows, candidates, keys, "inner")
        .withColumn("row_no", col("before") + local_row_no)
        .filter("row_no > skipped AND row_no <= skipped + size")
        .select("range_id", "row_no", *order_by)
    )


def _claims(
    rows: DataFrame,
    wider: DataFrame,
    counter: RangeCounter,
    keys: Sequence[str],
    part: str,
) -> tuple[DataFrame, int]:
    """Narrow the candidates in ``wider`` to the ``part`` values that overlap their pages.

    Returns the narrowed candidates and how many of them have too many matches to sort. Each
    candidate's ``before`` column holds the number of preceding matches in its range.
    """
    histogram = materialize(
        rows.groupBy(*keys, part, "day", "grade").agg(count("*").alias("rows"))
    )
    parts = histogram.select(*keys, part).distinct()
    # Repartition first, because a few materialized candidates fan out into many rows in the join.
    repartitioned = wider.repartition(
        get_shuffle_partitions(rows.sparkSession), "range_id"
    )
    match_counts = counter.count(
        histogram, lookup_join(repartitioned, parts, keys, "inner"), [*keys, part]
    )
    matches = col("matches")
    preceding_matches = (
        F.sum(matches).over(Window.partitionBy("range_id", *keys).orderBy(part))
        - matches
    )
    candidates = match_counts.withColumn(
        "before", col("before") + preceding_matches
    ).filter("matches > 0 AND before + matches > skipped AND before < skipped + size")
    materialized, oversized_count = materialize_and_count(
        materialize, candidates, where=matches > SORTED_ROWS
    )
    return materialized.drop("matches"), oversized_count


def _join_ranges(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"claimed_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    return rows.join(
        candidates.withColumnsRenamed(right_aliases), [*key_conditions, in_range()], how
    )
