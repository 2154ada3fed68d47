"""Tests for collocation mining against a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fundsieve.llm import collocations, fragments
from fundsieve.llm.collocations import mine_collocations, phrase_counts
from fundsieve.llm.queries import read_table, top_collocations
from tests.comparison import assert_rows_equal, get_physical_plan, stored_plans
from tests.llm.corpus import TextGenerator, documents


def reference_ngram_counts(rows, longest=4):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for size in range(1, longest + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[n:] for n in range(size)))
                )
    return counts


def reference_collocations(rows, min_count=30, top=2000):
    counts = reference_ngram_counts(rows)
    max_superphrase_freq = Counter()
    entries_by_lang = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, words), freq in candidates.items():
        for size in range(2, len(words)):
            for subphrase in zip(*(words[n:] for n in range(size))):
                max_superphrase_freq[lang, subphrase] = max(
                    max_superphrase_freq[lang, subphrase], freq
                )
    for (lang, words), freq in candidates.items():
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, split_counts = min(
            (2_000_000 * freq // sum(pair), k, pair) for k, pair in enumerate(splits)
        )
        if 100 * max_superphrase_freq[lang, words] < 80 * freq:
            entries_by_lang.setdefault(lang, []).append(
                (-score, -freq, " ".join(words).encode(), split_counts)
            )
    return [
        (
            lang,
            rank,
            phrase.decode(),
            -neg_freq,
            *split_counts,
            counts[lang, ()],
            -neg_score,
        )
        for lang, entries in entries_by_lang.items()
        for rank, (neg_score, neg_freq, phrase, split_counts) in enumerate(
            sorted(entries)[:top], start=1
        )
    ]


def test_drops_subphrase_only_when_longer_phrase_covers_most_occurrences(spark):
    texts = ["New York City. " * 8, "new\tYORK, " * 2, "york  city!" * 3, "new\nyork"]
    assert_rows_equal(
        mine_collocations(documents(spark, texts), min_count=5),
        [
            ("en", 1, "york city", 11, 14, 11, 36, 880_000),
            ("en", 2, "new york city", 8, 11, 11, 36, 727_272),
        ],
    )


@pytest.mark.parametrize("min_count, top", [(1, None), (4, 25)])
def test_edge_cases_and_ties_match_reference(unbroadcast, min_count, top):
    rng = random.Random(min_count)
    tokens = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "\U0001f600 ",
        "￮ ",
        "x y ",
        ".",
        "\r",
        "  ",
    ]
    langs = ["en", "und", None, ""]
    rows = [("".join(rng.choices(tokens, k=60)), rng.choice(langs)) for _ in range(60)]
    rows += [rows[0]] * 9 + [
        (None, "xx"),
        ("", None),
        ("?!", "en"),
        ("la " * 30_000, "long"),
    ]
    schema = "text string, lang string, count int, word0 int, fragment int"
    docs_df = unbroadcast.createDataFrame([(*row, 1, 2, 3) for row in rows], schema)
    result_df = mine_collocations(docs_df, min_count=min_count, top=top)
    assert_rows_equal(result_df, reference_collocations(rows, min_count, top))


@pytest.mark.parametrize("filter_cells", [1, 2**21], ids=["overfilled", "roomy"])
def test_counts_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(fragments, "_MAX_CELLS", filter_cells)
    generator = TextGenerator()
    texts = [generator.prose() for _ in range(300)]
    expected = reference_ngram_counts([(text, "en") for text in texts], longest=3)
    with stored_plans() as plans:
        result_df = phrase_counts(documents(spark, texts), longest=3, min_count=3)
        plans.append(get_physical_plan(result_df))
    operators = re.findall(
        r"^\(\d+\) (Generate|Window|Expand)", "".join(plans), re.MULTILINE
    )
    assert operators == ["Generate", "Window", "Expand"]
    assert_rows_equal(
        result_df,
        [("en", " ".join(w), len(w), n) for (_, w), n in expected.items() if n > 2],
    )


def test_splits_random_runs_of_frequent_bigrams_without_changing_counts(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(12)]
    rows = [(" ".join(rng.choices(words, k=50)), "en") for _ in range(200)]
    rows += [(f"w{n % 12} w0 w1 w2 w3 w{n % 11}", "en") for n in range(40)]
    rows += [rows[0], ("w1 w5 w7", None), (None, "en"), ("", "en"), ("w3", "de")]
    docs_df = spark.createDataFrame(rows, "text string, lang string")

    texts_df = docs_df.fillna({"text": "", "lang": "und"})
    fragment_texts = [
        row["fragment"]
        for row in fragments.split_at_rare_bigrams(texts_df, 30).collect()
    ]
    assert sum(len(fragment.split()) for fragment in fragment_texts) < 500

    frequent_ngrams = [
        (*key, n) for key, n in reference_ngram_counts(rows).items() if n >= 30
    ]
    assert_rows_equal(
        phrase_counts(docs_df),
        [(lang, " ".join(w), len(w), n) for lang, w, n in frequent_ngrams],
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    totals = {"": 2**63 - 1, "a": 2**62 + 3, "b": 2**62 + 2, "a b": 2**61 + 1}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in totals.items()
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, length int, count long"
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts_df)
    assert mine_collocations(counts_df).first()["score"] == 499_999


def test_empty_input_returns_no_rows_with_expected_types(spark):
    result_df = mine_collocations(documents(spark, []))
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("text", "lang").collect()
    assert_rows_equal(top_collocations(spark, data_dir), reference_collocations(rows))
