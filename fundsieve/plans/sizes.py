"""DataFrame size estimates and partition sizing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# A partition with fewer rows than this costs more to schedule than to compute.
_MIN_PARTITION_ROWS = 20_000

# A hash table or a sort of this many narrow rows takes about 64 MB.
_MAX_PARTITION_ROWS = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which is based on input file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed for ``rows`` narrow rows, up to the shuffle partition count."""
    return min(get_shuffle_partitions(spark), max(rows // _MIN_PARTITION_ROWS, 2))


def estimate_partitions_for_tables(*tables: DataFrame) -> int:
    """Estimate the partitions needed for each task's share of every table to fit in memory.

    Triggers a count of each table. Spark sizes tasks by compressed bytes and never exceeds the
    shuffle partition count, so by default a task may receive many millions of narrow rows.
    """
    rows = max(table.count() for table in tables)
    return max(
        estimate_partitions_for_rows(tables[0].sparkSession, rows),
        math.ceil(rows / _MAX_PARTITION_ROWS),
    )


def compact_partitions(df: DataFrame, rows: int) -> DataFrame:
    """Reduce a shuffled DataFrame's partition count to suit ``rows``, avoiding small files.

    ``coalesce`` would avoid the shuffle, but each task would hold the hash tables of all the
    partitions it merges.
    """
    num_partitions = estimate_partitions_for_rows(df.sparkSession, rows)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_overpartitioned = get_shuffle_partitions(df.sparkSession) > max(
        num_partitions, parallelism
    )
    return df.repartition(num_partitions) if is_overpartitioned else df
