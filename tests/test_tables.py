"""Test that result tables stay readable after failed writes and correct after repeated writes."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, raise_error

from fundsieve.errors import InputError, VerificationError
from fundsieve.sources.change_feed import ChangeFeed
from fundsieve.sources.tables import AppendOnlyTable, SnapshotTable
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture
def rows(spark):
    def build_df(value: str, *keys: int):
        return spark.range(1).select(
            explode(lit(list(keys))).alias("key"), lit(value).alias("value")
        )

    return build_df


def simulate_write_failure(write_fn, df) -> None:
    failing_df = df.withColumn("value", raise_error("lost halfway").cast("string"))
    with pytest.raises(Exception, match="lost halfway"):
        write_fn(failing_df)


def test_unwritten_table_does_not_exist_and_raises_on_read(spark, folder):
    assert not SnapshotTable(spark, folder).exists()
    with pytest.raises(InputError):
        SnapshotTable(spark, folder).read()


def test_failed_replace_preserves_previous_snapshot(spark, folder, rows):
    table = SnapshotTable(spark, folder)
    table.replace(rows("old", 1))
    simulate_write_failure(table.replace, rows("broken", 2))
    assert_rows_equal(SnapshotTable(spark, folder).read(), [(1, "old")])
    table.replace(rows("new", 3))
    assert_rows_equal(SnapshotTable(spark, folder).read(), [(3, "new")])


def test_append_once_is_idempotent_per_label_and_allows_retry_after_failure(
    spark, folder, rows
):
    table = AppendOnlyTable(spark, folder)
    table.append_once(rows("first", 1), "monday")
    table.append_once(rows("again", 1), "monday")
    simulate_write_failure(
        lambda df: table.append_once(df, "tuesday"), rows("broken", 2)
    )
    table.append_once(rows("retried", 2), "tuesday")
    assert_rows_equal(table.read(), [(1, "first"), (2, "retried")])


def test_append_new_inserts_only_new_keys(spark, folder, rows):
    table = AppendOnlyTable(spark, folder)
    table.append_new(rows("first", 1, 2), ["key"])
    assert_rows_equal(table.append_new(rows("second", 2, 3), ["key"]), [(3, "second")])
    assert_rows_equal(table.read(), [(1, "first"), (2, "first"), (3, "second")])


def test_upsert_replaces_all_rows_with_matching_key(spark, folder, rows):
    table = SnapshotTable(spark, folder)
    upsert = partial(table.upsert, key=["key"])
    table.replace_once(rows("start", 1, 1, 2, 2), "start")
    upsert(rows("a", 2, 3))
    simulate_write_failure(upsert, rows("broken", 1))
    upsert(rows("b", 3, 4))
    table.replace_once(rows("ignored", 9), "start")
    upsert(rows("c", 4))
    assert_rows_equal(
        spark.read.parquet(SnapshotTable(spark, folder).location()),
        [(1, "start"), (1, "start"), (2, "a"), (3, "b"), (4, "c")],
    )


def test_change_feed_ignores_failed_and_replayed_micro_batches(spark, folder, rows):
    feed = ChangeFeed(spark, folder, rows("", 0).schema)
    assert feed.latest("key").collect() == []
    feed.record(rows("first", 1, 2), 0)
    simulate_write_failure(partial(feed.record, delivery=1), rows("broken", 1))
    assert_rows_equal(feed.latest("key"), [(1, "first"), (2, "first")])
    feed.record(rows("retried", 2, 3), 1)
    feed.record(rows("none", 1).limit(0), 2)

    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}
    feed.record(rows("retried", 2, 3), 1)
    assert {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")
    } == mtimes_before
    assert_rows_equal(
        feed.latest("key"), [(1, "first"), (2, "retried"), (3, "retried")]
    )
    assert_rows_equal(feed.read(after=0), [(2, "retried", 1), (3, "retried", 1)])
    assert "PartitionFilters: [isnotnull(delivery" in get_physical_plan(
        feed.read(after=0)
    )
    with pytest.raises(VerificationError):
        feed.record(rows("more than before", 2, 3, 4), 1)
