"""Tests for the sliced count-min sketch against exact counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fundsieve.llm.arrays import mix64
from fundsieve.llm.count_min import CountMinSketch


def estimate_counts(spark, sketch, partitions):
    partial_sketches = pa.concat_tables(
        sketch.fill(i, hashes) for i, hashes in enumerate(partitions)
    )
    totals = sketch.merge(spark.createDataFrame(partial_sketches)).toArrow()
    totals_by_partition = (
        totals.filter(pc.field("part") == i) for i in range(len(partitions))
    )
    return np.concatenate([*map(sketch.estimate, partitions, totals_by_partition)])


@pytest.mark.parametrize(("width", "exact_share"), [(1, 0), (300, 0.3), (20_000, 0.99)])
def test_merged_partitions_match_single_sketch_and_never_undercount(
    spark, width, exact_share
):
    hashes = mix64(np.random.default_rng(0).zipf(1.2, 6000).astype(np.uint64))
    sketch = CountMinSketch(slices=5, width=width, depth=3, ceiling=100)
    counts = Counter(hashes.tolist())
    exact = np.minimum([counts[value] for value in hashes.tolist()], sketch.ceiling)
    merged = estimate_counts(spark, sketch, np.split(hashes, [0, 1, 2500, 4000]))
    assert (merged == estimate_counts(spark, sketch, [hashes])).all()
    assert (merged >= exact).all() and (merged == exact).mean() >= exact_share


def test_larger_sketch_adds_slices_without_increasing_width():
    small, large = (CountMinSketch.with_counters(2**bits) for bits in (30, 48))
    assert small.width == large.width and large.slices * large.width == 2**48
    assert CountMinSketch.with_counters(0, min_slices=4)[:2] == (4, 1)


def test_very_large_sketch_counts_single_partition_exactly():
    values = np.random.default_rng(1).integers(0, 30_000, 50_000)
    sketch = CountMinSketch.with_counters(2**50)
    hashes = mix64(values.astype(np.uint64))
    estimated = sketch.estimate(hashes, sketch.fill(0, hashes))
    assert (estimated == np.minimum(np.bincount(values)[values], 2)).all()
