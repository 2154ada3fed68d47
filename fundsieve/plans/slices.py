"""Offset pagination without a global sort.

The key range is split into buckets, and per-bucket row counts identify the buckets that contain
the requested page. While those hold too many rows, they are bucketed again, with the key range
filter skipping all other files. Only a bounded number of rows is sorted, regardless of the offset.
To fetch many pages at once, see :mod:`fundsieve.plans.range_pages`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundsieve.plans.buckets import with_bucket
from fundsieve.plans.ordering import number_rows
from fundsieve.plans.scratch import materialize

SORTED_ROWS = 20_000

# Target and maximum number of keys to sample as bucket boundaries.
_SLICES = 800
_MAX_EDGES = 1_023


def get_sorted_page(
    rows: DataFrame, order_by: Sequence[str], offset: int, size: int
) -> DataFrame:
    """Return ``size`` rows after skipping the first ``offset``, with their global ``row_no``.

    The first column of ``order_by`` is the bucketing key and must not be null.
    """
    rows_before = 0
    candidate_count = rows.count()
    previous_count = None
    # Rows that share a key cannot be split further, so they fall back to the distributed sort.
    while SORTED_ROWS < candidate_count != previous_count:
        previous_count = candidate_count
        rows, skipped, candidate_count = _prune_slices(
            rows, order_by[0], candidate_count, offset - rows_before, size
        )
        rows_before += skipped

    row_no = (col("row_no") + rows_before).alias("row_no")
    numbered_df = number_rows(materialize(rows), order_by, "row_no").select(
        row_no, *rows.columns
    )
    return numbered_df.filter(col("row_no").between(offset + 1, offset + size))


def _prune_slices(
    rows: DataFrame, key: str, total: int, offset: int, size: int
) -> tuple[DataFrame, int, int]:
    """Return the rows in buckets overlapping the page, and the row counts before and in them."""
    sample_df = rows.select(key).sample(_SLICES / max(total, _SLICES), seed=0)
    boundaries = sorted(
        {boundary for (boundary,) in sample_df.orderBy(key).take(_MAX_EDGES)}
    )
    bucket_counts = sorted(
        with_bucket(rows, key, boundaries, "_slice").groupBy("_slice").count().collect()
    )

    rows_before = 0
    candidate_count = 0
    selected_buckets = []
    for bucket, count in bucket_counts:
        if not selected_buckets and rows_before + count <= offset:
            rows_before += count
        elif rows_before + candidate_count < offset + size:
            candidate_count += count
            selected_buckets.append(bucket)
    if not selected_buckets:
        return rows.limit(0), rows_before, 0
    if selected_buckets[0] > 0:
        rows = rows.filter(col(key) >= boundaries[selected_buckets[0] - 1])
    if selected_buckets[-1] < len(boundaries):
        rows = rows.filter(col(key) < boundaries[selected_buckets[-1]])
    return rows, rows_before, candidate_count
