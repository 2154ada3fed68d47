"""Test the quality metrics, the label model and its predictions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from fundsieve.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    METRICS,
    LabelModel,
    fit_label_model,
    judge_by_rules,
)
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id, split_words


def plain_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + offset
        for i, w in enumerate(windows)
        if counts[w] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", " \t", "😀#\xa0<", "\r\n", "\x0b"]
    texts = [None, "", " \n \n", "a " * 8, "a " * 9]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(80)]
    rows = collect_by_doc_id(judge_by_rules(documents(spark, texts)))
    assert [tuple(row[name] for name in METRICS) for row in rows] == [
        *map(plain_measures, texts)
    ]


def test_base_rules_fail_just_past_thresholds(spark):
    distinct = [f"w{n}" for n in range(70)]
    repeated = [f"r{n}" for n in range(15)] * 2
    texts = [distinct[:19], distinct[:20], distinct + repeated, distinct[1:] + repeated]
    rows = collect_by_doc_id(judge_by_rules(documents(spark, map(" ".join, texts))))
    assert [row["base_failed"] for row in rows] == [True, False, False, True]
    assert not (rows[0]["kept"] or rows[3]["kept"])


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.6)

    def sample_votes():
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.03)
    assert model.on_bad == pytest.approx(accuracies, abs=0.03)
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD)) > 0.9
    assert model.posterior((ABSTAIN,) * 4) == pytest.approx(model.good_share)


def test_label_model_ignores_rule_that_always_votes_bad():
    votes = (GOOD,) * 9 + (BAD,)
    assert fit_label_model({votes: 50}, len(votes)).posterior(votes) > 0.9


def test_fit_raises_when_estimates_do_not_converge(monkeypatch):
    posteriors = cycle([0.2, 0.8])
    monkeypatch.setattr(LabelModel, "posterior", lambda model, votes: next(posteriors))
    with pytest.raises(RuntimeError, match="do not settle"):
        fit_label_model({(GOOD, BAD): 10}, 2)


def test_class_prior_is_uniform_for_empty_input():
    assert fit_label_model({}, 2).good_share == 0.5


def test_rejects_junk_but_tolerates_one_weak_rule_failure(spark):
    generator = TextGenerator()
    clean = [generator.prose() for _ in range(60)]
    unpunctuated = [generator.prose().replace(".", "") for _ in range(8)]
    junk = [
        separator.join(generator.words(80))
        for separator in ("### ", "$$$ | ")
        for _ in range(8)
    ]
    rows = collect_by_doc_id(
        judge_by_rules(documents(spark, clean + unpunctuated + junk))
    )
    assert [row["kept"] for row in rows] == [True] * 68 + [False] * 16
    assert rows[60]["objections"] == ["sentence_ends"]
