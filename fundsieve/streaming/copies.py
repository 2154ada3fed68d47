"""Deduplication for streams from at-least-once sources."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where the key first appears.

    The state holds only the distinct keys. Null is treated as a regular key value.
    """
    return deduplicate_within_batches(stream, key).dropDuplicates(list(key))


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` in each Arrow batch, without a shuffle or any state.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to the same task. This step
    limits that skew by reducing a hot key to one row per Arrow batch of thousands of rows.
    """
    key_columns = list(key)

    def keep_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_rows, df.schema)
