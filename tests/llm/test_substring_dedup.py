"""Test substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random

import pytest

from fundsieve.llm.frames import select_keyed_texts
from fundsieve.llm.queries import read_table, repeated_passage_digests
from fundsieve.llm.substring_dedup import (
    remove_repeated_passages,
    find_candidate_windows,
)
from tests.llm.corpus import documents, collect_by_doc_id, split_words


def reference_substring_dedup(texts, width):
    seen = set()
    for words in map(split_words, texts):
        removed_indices = set()
        for start, window in enumerate(
            zip(*(words[offset:] for offset in range(width)))
        ):
            if window in seen:
                removed_indices.update(range(start, start + width))
            seen.add(window)
        yield len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c d", " é\ta  b\nc d\n\nz ", "a b C", "x x x x x", None, "", "b c d"]
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window=3)
    )
    assert [row["text"] for row in rows] == [
        "a b c d",
        " é\tz ",
        "a b C",
        "x ",
        None,
        "",
        "",
    ]
    assert [row["n_removed"] for row in rows] == [0, 4, 0, 4, 0, 0, 3]


@pytest.mark.parametrize("width", [1, 7, 20])
def test_deduplication_matches_reference(unbroadcast, width):
    rng = random.Random(width)
    words = ["a", "a", "a", "a", "a", "b", "a-rather-long-word", "a-rather-long-wore"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [texts[3]] * 100
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(unbroadcast, texts), width)
    )
    actual = [
        (row["n_words"], row["n_removed"], split_words(row["text"])) for row in rows
    ]
    assert actual == list(reference_substring_dedup(texts, width))


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    texts = [" ".join(f"{doc_id}-{n}" for n in range(219)) for doc_id in range(100)]
    docs = documents(spark, [*texts, texts[0]])
    candidates = {
        row["doc_id"]: row["later"] + [window["start"] for window in row["undecided"]]
        for row in find_candidate_windows(select_keyed_texts(docs), window=20).collect()
    }
    assert sorted(candidates.pop(0)) == sorted(candidates.pop(100)) == list(range(200))
    assert sum(map(len, candidates.values())) < 0.02 * 99 * 200


def test_common_passage_is_deduplicated_within_each_partition(spark):
    docs = documents(spark, ["one two three"] * 900)
    rows = find_candidate_windows(select_keyed_texts(docs), window=3).collect()
    n_undecided, n_duplicates = (
        sum(len(row[name]) for row in rows) for name in ("undecided", "later")
    )
    assert (
        n_undecided <= spark.sparkContext.defaultParallelism
        and n_undecided + n_duplicates == 900
    )


def test_result_is_independent_of_partition_size(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(120)] + [
        " \n"
    ]
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window=6, part_bytes=40)
    )
    actual = [
        (row["n_words"], row["n_removed"], split_words(row["text"])) for row in rows
    ]
    assert actual == list(reference_substring_dedup(texts, 6))


def test_sample_corpus_digests_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        row["text"]
        for row in collect_by_doc_id(read_table(spark, data_dir, "documents"))
    ]
    assert [
        row[1:] for row in collect_by_doc_id(repeated_passage_digests(spark, data_dir))
    ] == [
        (
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for n_words, n_removed, remaining_words in reference_substring_dedup(texts, 20)
    ]
