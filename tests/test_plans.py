"""Test that the plan helpers match naive implementations and avoid partition skew from hot keys."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor
from pathlib import Path
from random import Random
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from fundsieve.plans import joins, scratch, slices
from fundsieve.plans.buckets import with_bucket
from fundsieve.plans.concurrency import run_together
from fundsieve.plans.joins import (
    broadcast_if_small,
    hot_keys,
    lookup_join,
    repeated_lookups,
)
from fundsieve.plans.ordering import number_rows
from fundsieve.plans.quantiles import compute_exact_quantiles
from fundsieve.plans.sizes import estimate_size_bytes
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.tables import MAX_AMOUNT, amounts

PROBABILITIES = [
    Fraction(0),
    Fraction(1, 4),
    Fraction(3, 10),
    Fraction(99, 100),
    Fraction(1),
]


def get_max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(unbroadcast):
    """Return 90,000 rows, a third with key 7 and a third with a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END")
    return unbroadcast.range(90_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(unbroadcast):
    return unbroadcast.range(2_500).selectExpr("id AS key", "id * 2 AS detail")


@pytest.mark.parametrize(
    "values",
    [
        ["5"],
        ["1", "2"],
        ["9500"] * 90 + ["0", "-3.10", "9500.01"],
        [-MAX_AMOUNT, MAX_AMOUNT, MAX_AMOUNT - Decimal("0.01"), "0.01"],
        [
            Decimal(cents) / 100
            for cents in Random(1).choices(range(-500, 200_000), k=3000)
        ],
    ],
    ids=["one", "two", "hot value", "extremes", "many"],
)
def test_quantiles_match_sort_based_reference(make, values):
    sorted_values = sorted(map(Fraction, values))

    def compute_expected(probability):
        position = probability * (len(sorted_values) - 1)
        low = sorted_values[floor(position)]
        high = sorted_values[ceil(position)]
        quantile = low + (high - low) * (position % 1)
        return quantile, bisect_left(sorted_values, quantile), len(sorted_values)

    actual = compute_exact_quantiles(
        make.transactions(*amounts(*values, None)), "amount_cad", PROBABILITIES
    )
    assert_rows_equal(
        actual, [(i, *compute_expected(p)) for i, p in enumerate(PROBABILITIES)]
    )


def test_grouped_quantiles_keep_null_keys_and_skip_all_null_groups(make):
    df = make.transactions(
        *amounts(1, 2, transaction_type=None),
        *amounts(10, 20, 40, transaction_type="POS"),
        *amounts(None, transaction_type="ACH"),
    )
    medians = compute_exact_quantiles(
        df, "amount_cad", [Fraction(1, 2)], by=["transaction_type"]
    )
    assert_rows_equal(
        medians.select("transaction_type", "quantile"), [(None, 1.5), ("POS", 20)]
    )


@pytest.mark.parametrize("edges", [[], [5], [2, 2, 2, 7], list(range(0, 40, 3))])
def test_bucket_index_counts_edges_at_or_below_value(spark, edges):
    actual = with_bucket(spark.range(-1, 42), "id", edges, "bucket")
    assert_rows_equal(
        actual, [(value, bisect_right(edges, value)) for value in range(-1, 42)]
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_row_number_window(skewed, within):
    numbered = number_rows(skewed, [desc("id")], "found", within)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(desc("id")))
    assert (
        numbered.withColumn("wanted", row_number).filter("found = wanted").count()
        == 90_000
    )
    assert get_max_partition_fraction(numbered) < 0.25


def test_detects_hot_keys(skewed):
    assert set(hot_keys(skewed, "key")) == {7, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_without_skew(skewed, lookup, how):
    joined = lookup_join(skewed, lookup, "key", how)
    plain_join = skewed.join(lookup, "key", how)
    assert joined.exceptAll(plain_join).union(plain_join.exceptAll(joined)).isEmpty()
    assert (
        get_max_partition_fraction(joined)
        < 0.3
        < get_max_partition_fraction(plain_join)
    )


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError):
        lookup_join(skewed, lookup, "key", "full")


def test_repeated_lookups_match_plain_join_without_skew(skewed, lookup):
    aggregates = (count("*"), F.sum("id"), F.sum("detail"))
    with repeated_lookups(skewed, "key") as join:
        assert_rows_equal(
            join(lookup).agg(*aggregates), skewed.join(lookup, "key").agg(*aggregates)
        )
        assert get_max_partition_fraction(join(lookup)) < 0.3


def test_only_small_dataframes_are_broadcast(skewed, lookup):
    assert "Broadcast" in get_physical_plan(
        skewed.join(broadcast_if_small(lookup), "key")
    )
    too_large = broadcast_if_small(lookup, max_rows=100)
    assert "Broadcast" not in get_physical_plan(skewed.join(too_large, "key"))
    assert too_large.count() == 2_500


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(session, "stage")


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(14):
        df = scratch.checkpoint(df.join(df, "id"))
    assert df.count() == 3
    assert estimate_size_bytes(df).bit_length() < 5_000


def test_run_together_preserves_order_and_propagates_exceptions(spark):
    assert run_together(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(2).count, lambda: 1 / 0)


def test_statistics_join_avoids_skew_above_broadcast_limit(unbroadcast, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    df = unbroadcast.range(64_000, numPartitions=64)
    facts = df.selectExpr("if(id % 9 = 0, id, NULL) AS key")
    joined = joins.statistics_join(facts, facts.groupBy("key").count(), ["key"])
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert joined.columns == ["key", "count"]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 0.3 * 64_000


@pytest.mark.parametrize("skipped", [0, 123_456, 199_999, 200_000])
def test_pagination_sorts_bounded_number_of_rows(spark, monkeypatch, skipped):
    monkeypatch.setattr(slices, "SORTED_ROWS", 40)
    df = spark.range(400_000).selectExpr("format_string('%06d', id) AS key", "id")
    with patch.object(slices, "number_rows", wraps=number_rows) as number_rows_spy:
        page = slices.get_sorted_page(
            df.filter("id % 2 = 0"), ["key"], skipped, 3
        ).select("row_no", "id")
    assert_rows_equal(
        page, [(n + 1, 2 * n) for n in range(skipped, skipped + 3) if n < 200_000]
    )
    assert number_rows_spy.call_args.args[0].count() <= 40


def test_scratch_scope_drops_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_together(spark, lambda: scratch.materialize(unscoped_df))
        assert get_first_input_file(scoped_df).exists()
    assert (
        not get_first_input_file(scoped_df).exists()
        and get_first_input_file(unscoped_df).exists()
    )
    assert scratch.materialize(unscoped_df).count() == 3
