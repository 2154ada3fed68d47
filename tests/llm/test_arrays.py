"""Tests for the array and packet serialization helpers used in Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundsieve.llm.arrays import Words, iter_chunks, rolling_hashes
from fundsieve.llm.packets import pack, sum_vectors, unpack
from tests.llm.corpus import split_words

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@hypothesis_settings
@given(st.lists(st.text("aé\0\xa0 \n\x1c", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 21))
def test_rolling_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = rolling_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=9), max_size=4))
def test_packets_round_trip(columns):
    packet = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(packet)] == columns


def test_iter_chunks_does_not_split_texts():
    texts = ["a" * 4, "", "b" * 25, "c", "d" * 9, "e"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], 10)
    ]
    assert chunks == [texts[:3], ["c"], texts[4:]]


def test_sums_vectors_across_partitions(spark):
    def accumulate(batches, vector):
        for batch in batches:
            np.add.at(
                vector, batch["id"].to_numpy() % 3 * 70_000, batch["id"].to_numpy() - 5
            )

    total = sum_vectors(spark.range(9, numPartitions=4), 140_001, accumulate)
    assert (total[::70_000].tolist(), np.count_nonzero(total)) == ([-6, -3, 0], 2)
