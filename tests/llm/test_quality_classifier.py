"""Test the sharded Kneser-Ney model against a reference, and the classifier built on it."""

from __future__ import annotations

import math
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from fundsieve.llm import kneser_ney, quality_classifier
from fundsieve.llm.arrays import CHUNK_BYTES
from fundsieve.llm.frames import document_key, select_keyed_texts, small_arrow_batches
from fundsieve.llm.packets import pack
from fundsieve.llm.quality_classifier import (
    classify_by_perplexity,
    is_held_out,
    filter_trusted_documents,
)
from fundsieve.llm.queries import read_table
from fundsieve.llm.vocabulary import FIRST_WORD_ID, START, STUTTER
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id


def shape(word):
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        ".,;:!?'\"()-",
        string.punctuation,
    )
    return tuple(
        char in chars
        for char in (word[0], word[-2:][0], word[-1])
        for chars in char_classes
    )


class ReferenceKneserNeyModel:
    """Dictionary-based trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.known = {
            word for word, n in Counter(" ".join(texts).split()).items() if n > 1
        }
        self.size = FIRST_WORD_ID + len(self.known)
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for context_length in (2, 1, 0):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            self.discounts[context_length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        ids, words = [START, START], text.split()
        for i, word in enumerate(words):
            is_repeated = i >= 2 and words[i - 2] == words[i - 1] == word
            ids.append(
                STUTTER if is_repeated else word if word in self.known else shape(word)
            )
        return list(zip(ids, ids[1:], ids[2:]))

    def probability(self, context, word):
        backoff_prob = self.probability(context[1:], word) if context else 1 / self.size
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return backoff_prob
        count = counts.get(word, 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        oov_penalty = math.log(self.size) * sum(
            ngram[2] not in self.known for ngram in ngrams
        )
        loss = oov_penalty - sum(
            math.log(self.probability(ngram[:2], ngram[2])) for ngram in ngrams
        )
        return math.exp(loss / len(ngrams))


@pytest.mark.parametrize("words_per_shard", [150, 10**6])
def test_perplexity_matches_reference_for_any_shard_size(spark, words_per_shard):
    generator = TextGenerator()
    train_texts = [generator.prose() for _ in range(60)]
    texts = [
        train_texts[0],
        "the",
        "NEVER seen!!",
        "of " * 9,
        *(generator.prose() for _ in range(6)),
    ]
    model = kneser_ney.train(documents(spark, train_texts), words_per_shard)
    reference = ReferenceKneserNeyModel(train_texts)
    assert model.vocabulary.size == reference.size
    context = reference.trigrams("of the the")[2][:2]
    ids = [
        *reference.followers[()],
        *[None] * (reference.size - len(reference.followers[()])),
    ]
    assert sum(reference.probability(context, word) for word in ids) == pytest.approx(1)

    docs = documents(spark, texts)
    scored = kneser_ney.perplexities(model, docs.union(docs)).join(
        select_keyed_texts(docs), "doc_key"
    )
    actual = [row["perplexity"] for row in collect_by_doc_id(scored)]
    assert actual == pytest.approx([*map(reference.perplexity, texts)], rel=1e-5)


def test_vocabulary_includes_every_word_seen_twice(spark):
    # The synthetic words all have the same shape, and there are too many for 16-bit IDs.
    def make_text(start):
        return " ".join(f"w{n}xx" for n in range(start, start + 100))

    common = [*map(make_text, range(0, 70_000, 100))]
    rare = make_text(70_000)
    unseen = make_text(80_000)
    model = kneser_ney.train(documents(spark, common * 3 + [rare] * 2))
    docs = documents(spark, [rare, unseen])
    scored = kneser_ney.perplexities(model, docs).join(
        select_keyed_texts(docs), "doc_key"
    )
    rare_perplexity, unseen_perplexity = (
        row["perplexity"] for row in collect_by_doc_id(scored)
    )
    assert rare_perplexity < 10 and unseen_perplexity > 70_000
    assert model.vocabulary.size == FIRST_WORD_ID + 70_100


def test_shard_scoring_peak_memory_is_under_100_bytes_per_trigram():
    trigrams = kneser_ney._count_ngrams(
        *np.random.default_rng(0).integers(0, 1000, (3, 500_000))
    )
    bigrams = kneser_ney._count_ngrams(trigrams[0], trigrams[2])
    packets = [
        bytes([kneser_ney._TRIGRAMS]) + kneser_ney._pack_counts(*trigrams),
        bytes([kneser_ney._BIGRAMS]) + kneser_ney._pack_counts(*bigrams),
        bytes([kneser_ney._LOOKUPS]) + pack(*np.zeros((6, 1), np.int64)),
    ]
    discounts = [np.arange(4) / 2] * 3
    smoothing = kneser_ney.SmoothingParams(
        1000, np.ones(FIRST_WORD_ID, np.int64), 1000, 0.5, *discounts
    )
    tracemalloc.start()
    try:
        (result,) = kneser_ney._score_shard(smoothing, 0, iter(packets))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result) == 1 and peak_bytes < 100 * len(trigrams[0])


def test_ids_and_counts_beyond_32_bits_do_not_overflow():
    tables = ([[1, 5], [2, 2**33], [2**31 - 1, 1]], [[1], [2], [2**31 - 1]])
    packets = [kneser_ney._pack_counts(*np.array(table)) for table in tables]
    merged = kneser_ney._merge_counts(map(kneser_ney._unpack_counts, packets))
    assert np.array(merged).tolist() == [[1, 5], [2, 2**33], [2**32 - 2, 1]]


def test_arrow_batches_of_wide_rows_stay_near_chunk_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    with small_arrow_batches(spark):
        (capped_bytes,) = (
            df.mapInArrow(get_batch_sizes, "bytes long").agg(F.max("bytes")).first()
        )
    (default_bytes,) = (
        df.mapInArrow(get_batch_sizes, "bytes long").agg(F.max("bytes")).first()
    )
    assert 0.9 * CHUNK_BYTES < capped_bytes < 1.1 * CHUNK_BYTES < default_bytes


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted = filter_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    predictions = classify_by_perplexity(docs, trusted).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_rejects_shuffled_and_partially_corrupted_texts(spark):
    # The texts and corruptions are synthetic. A few fixed phrases make word order learnable.
    generator = TextGenerator()
    rng = generator.random
    phrases = [generator.phrase(3) for _ in range(30)]

    def make_words():
        return " ".join(
            f"{generator.phrase(12)} {rng.choice(phrases)}" for _ in range(40)
        ).split()

    def make_corrupted_words():
        return [
            "".join(rng.sample("qxzjkvw", 6)) if rng.random() < 0.2 else w
            for w in make_words()
        ]

    trusted = documents(spark, [" ".join(make_words()) for _ in range(300)])
    factories = (
        make_words,
        lambda: rng.sample(make_words(), 600),
        make_corrupted_words,
    )
    docs = documents(
        spark, [" ".join(factory()) for factory in factories for _ in range(10)]
    )
    keep_flags = [
        row["kept"] for row in collect_by_doc_id(classify_by_perplexity(docs, trusted))
    ]
    assert keep_flags == [True] * 10 + [False] * 20


def test_perplexity_threshold_is_per_language(spark):
    generator = TextGenerator()
    rows = [(generator.prose(), "rich") for _ in range(200)]
    rows += [
        (" ".join(generator.random.sample(list("uvwxyz") * 12, 72)), "plain")
        for _ in range(200)
    ]
    train_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    trusted = spark.createDataFrame(train_rows, ["doc_id", "text", "lang"])
    text = generator.prose()
    test_rows = [
        (n, text, lang) for n, lang in enumerate(["rich", "plain", "unknown", None])
    ]
    predictions = classify_by_perplexity(
        spark.createDataFrame(test_rows, trusted.schema), trusted
    )
    assert [row["kept"] for row in collect_by_doc_id(predictions)] == [
        True,
        False,
        True,
        True,
    ]


def test_thresholds_shrink_language_quantiles_towards_global_quantile(spark):
    generator = TextGenerator()
    langs = ["many"] * 300 + ["some"] * 60 + ["few"] * 8 + [None] * 20
    rows = [
        (n, generator.prose(1 + n % 9), lang)
        for n, lang in enumerate([*langs, "unseen"])
    ]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang"]).withColumn(
        "held", is_held_out()
    )
    actual = classify_by_perplexity(
        docs, docs.filter(f"doc_id < {len(langs)}"), 0.9
    ).collect()

    def quantile(values, q):
        return np.quantile(np.ceil(values * 100), q) / 100 if len(values) else 0

    def shrink_quantile(values, q, prior, weight):
        return (len(values) * quantile(values, q) + weight * prior) / (
            len(values) + weight
        )

    log_ppl = np.log([row.perplexity for row in actual])
    held_out = np.array([row.held for row in actual])
    noise = np.sqrt([1 / len(row.text.split()) + 1 / 1000 for row in actual])
    lang_masks = (
        np.array([[other.lang == row.lang for other in actual] for row in actual])
        & held_out
    )
    global_quantile = quantile(log_ppl[held_out], 0.9)
    centres = np.array(
        [shrink_quantile(log_ppl[mask], 0.5, global_quantile, 1) for mask in lang_masks]
    )
    scores = (log_ppl - centres) / noise
    pooled = shrink_quantile(scores[held_out], 0.9, 18, 20)
    lang_thresholds = centres + noise * [
        shrink_quantile(scores[mask], 0.9, pooled, 20) for mask in lang_masks
    ]
    thresholds = np.where(
        [row.lang is None for row in actual],
        global_quantile + noise * pooled,
        lang_thresholds,
    )
    assert [row.max_perplexity for row in actual] == pytest.approx(np.exp(thresholds))
    assert (
        [row.kept for row in actual]
        == list(log_ppl <= thresholds)
        != [True] * len(actual)
    )


def test_perplexity_threshold_is_inclusive(spark, monkeypatch):
    def fake_perplexities(_, docs):
        scores = docs.select(document_key(), col("text").cast("double"), lit(1))
        return scores.toDF("doc_key", "perplexity", "n_words")

    # Each text is parsed as its own perplexity, and the threshold is exp(0).
    empty_thresholds = spark.createDataFrame(
        [], "lang string, centre double, limit double"
    )
    thresholds = empty_thresholds, {"centre": 0.0, "limit": 0.0}
    monkeypatch.setattr(quality_classifier, "train", lambda _: None)
    monkeypatch.setattr(quality_classifier, "perplexities", fake_perplexities)
    monkeypatch.setattr(quality_classifier, "_limits", lambda *_: thresholds)
    docs = documents(
        spark, [repr(math.nextafter(1, target)) for target in (0, 1, 1, 2)]
    )
    rows = collect_by_doc_id(classify_by_perplexity(docs, docs))
    assert {row["max_perplexity"] for row in rows} == {1}
    assert [row["kept"] for row in rows] == [True, True, True, False]


def test_empty_trusted_set_rejects_only_blank_documents(spark):
    docs = documents(spark, ["### $$$", " ", None])
    rows = collect_by_doc_id(classify_by_perplexity(docs, docs.limit(0)))
    assert [(row["kept"], row["perplexity"] is None) for row in rows] == [
        (True, False),
        (False, True),
        (False, True),
    ]
