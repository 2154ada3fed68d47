"""Tests for line-level deduplication against a brute-force search of all line spans."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from fundsieve.llm.frames import select_keyed_texts
from fundsieve.llm.line_dedup import winnow_fingerprints, remove_repeated_lines
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id


def reference_line_dedup(texts, min_run, min_words):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(nonblank_indices) + 1), 2):
            span = tuple(lines[i].strip() for i in nonblank_indices[start:end])
            meets_threshold = (
                len(span) >= min_run or len(" ".join(span).split()) >= min_words
            )
            if meets_threshold and span in seen:
                removed_indices.update(
                    range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                )
            seen.add(span)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def run_line_dedup(spark, texts, *args):
    rows = collect_by_doc_id(remove_repeated_lines(documents(spark, texts), *args))
    return [(row["text"], row["n_removed_lines"]) for row in rows]


def test_removes_duplicate_spans_but_keeps_first_occurrences_and_short_spans(spark):
    texts = [
        "a\nb\nc\nd",
        "x\n a\n\nb\r\nc\nd\n\ny",
        "a\nb\nz",
        "a\nb\nc",
        None,
        "",
        "q\n" * 5,
    ]
    assert run_line_dedup(spark, texts) == [
        (texts[0], 0),
        ("x\n\ny", 5),
        ("a\nb\nz", 0),
        ("", 3),
        (None, 0),
        ("", 0),
        ("q\n", 4),
    ]


def test_removes_short_duplicate_spans_that_meet_word_threshold(spark):
    generator = TextGenerator()
    single_line = generator.phrase(60)
    titled_text = f"Title\n\n{generator.phrase(55)}"
    # The Chinese sentence is synthetic.
    originals = [
        single_line,
        titled_text,
        "a b c\nd e f",
        "p q r s t",
        "哪条河流经古老的港口小镇最后注入大海",
    ]
    duplicates = [f"x\n {single_line}\ny", *originals[1:], "a b c\nTitle"]
    assert run_line_dedup(spark, originals + duplicates) == [
        *((text, 0) for text in originals),
        ("x\ny", 1),
        ("", 3),
        ("", 2),
        ("p q r s t", 0),
        ("", 1),
        ("a b c\nTitle", 0),
    ]


@pytest.mark.parametrize(
    "min_run, min_words", [(1, 6), (3, 6), (6, 6), (3, 99), (6, 11)]
)
def test_line_dedup_matches_reference(unbroadcast, min_run, min_words):
    rng = random.Random(min_run)
    generator = TextGenerator()
    lines = ["one", "two", "three ", "\tthree", "four\r", "", " "]
    lines += [generator.phrase(size) for size in (2, 2, 3, 3, 4, 5, 6, 9)]

    def make_line():
        return (
            rng.choice(lines)
            if rng.random() < 0.9
            else generator.phrase(rng.randint(1, 8))
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 25))) for _ in range(150)
    ]
    texts += [texts[7]] * 100 + [
        f"{make_line()}\n{text[9:]}\n{make_line()}" for text in texts[:40]
    ]
    expected = list(reference_line_dedup(texts, min_run, min_words))
    assert run_line_dedup(unbroadcast, texts, min_run, min_words) == expected


@pytest.mark.parametrize("words, window", [(1, 10), (3, 4), (12, 1)])
def test_winnowing_has_expected_fingerprint_density(spark, words, window):
    lines = (f"{i} " * words for i in range(3000))
    fingerprints_df = winnow_fingerprints(
        select_keyed_texts(documents(spark, ["\n".join(lines)])), 10, min_words=12
    )
    assert fingerprints_df.count() == pytest.approx(3000 * 2 / (window + 1), rel=0.1)
