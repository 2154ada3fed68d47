"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fundsieve.llm.frames import select_keyed_texts
from fundsieve.llm.minhash import LshBanding, compute_signatures, assign_lsh_buckets
from fundsieve.llm.near_duplicates import mark_near_duplicates
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id


def reference_duplicate_groups(texts, width):
    doc_words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in doc_words
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (len(shingles[n]), group_ids[n], group_ids[n] == n) for n in range(len(texts))
    ]


def groups(spark, texts, width, **options):
    rows = collect_by_doc_id(
        mark_near_duplicates(documents(spark, texts), width, **options)
    )
    return [(row["n_shingles"], row["component_id"], row["kept"]) for row in rows]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_pairwise_reference(unbroadcast, width):
    generator = TextGenerator(width)
    original = generator.phrase(150)
    template = generator.phrase(100)
    chain = [generator.phrase(150)]
    for _ in range(15):
        chain.append(generator.edited(chain[-1], 3))
    texts = [
        None,
        "",
        " ",
        "One",
        "one ",
        "É",
        "é",
        "a b c",
        "A  B\nc",
        *chain,
        *[original] * 60,
    ]
    texts += [
        generator.edited(original, generator.random.randint(1, 12)) for _ in range(120)
    ]
    texts += [
        f"{template} {generator.phrase(generator.random.randint(8, 40))}"
        for _ in range(120)
    ]
    texts += [generator.prose() for _ in range(40)]
    generator.random.shuffle(texts)
    assert groups(unbroadcast, texts, width) == reference_duplicate_groups(texts, width)


def test_similarity_threshold_is_inclusive(spark):
    sizes = (("a", 101), ("a", 81), ("b", 101), ("b", 80))
    texts = [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    assert [group_id for _, group_id, _ in groups(spark, texts, 2)] == [0, 0, 2, 3]


def test_handles_no_candidate_pairs_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism
    )
    assert groups(session, ["a b c", "x y"], 2) == [(2, 0, True), (1, 1, True)]


def test_finds_duplicates_when_first_bucket_member_is_dissimilar(spark):
    words = [f"w{n}" for n in range(60)]
    # With one hash per collection, every bucket of the full text has a fragment as its first member.
    fragments = [" ".join(set(words) - set(words[offset::3])) for offset in range(3)]
    texts = [*fragments, " ".join(words), " ".join(words[1:])]
    actual = groups(
        spark, texts, 1, banding=LshBanding(hashes=1, collections=6, repetitions=1)
    )
    assert [group_id for _, group_id, _ in actual] == [0, 1, 2, 3, 3]


def test_collision_rate_matches_banding_probability(spark):
    banding, n_pairs = LshBanding(), 400
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 30))
        for pair in range(n_pairs)
        for start in (0, 10)
    ]
    buckets = assign_lsh_buckets(
        compute_signatures(select_keyed_texts(documents(spark, texts)), 1, banding),
        banding,
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    n_collisions = bucket_stats.filter("size = 2").select("first").distinct().count()
    assert n_collisions / n_pairs == pytest.approx(
        1 - banding.miss_probability(0.5), abs=0.08
    )
    assert banding.miss_probability(0.8) < 1e-5
