"""Tests for benchmark decontamination: retrieval against exact cosine search, and word overlap."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fundsieve.llm.decontamination import (
    LeakCriteria,
    common_subsequence_lengths,
    mark_contaminated,
)
from fundsieve.llm.latent_space import LatentIndex, Passages, fit_latent_space
from tests.comparison import get_physical_plan
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id


def compute_column_weights(space, queries):
    weights = np.zeros(len(space.term_vectors), np.float32)
    terms = np.unique(queries.terms)
    weights[space.columns[terms]] = space.idf[terms]
    return weights


def build_tf_idf_rows(passages, space, queries):
    """Return a dense TF-IDF matrix of the passages over the query vocabulary."""
    return passages.times(
        space.columns, np.diag(compute_column_weights(space, queries))
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        pa.table({"item_id": range(len(items)), "text": items})
    )


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(0)
    for _ in range(200):
        alphabet = range(rng.randint(1, 40))
        first, second = (
            rng.choices(alphabet, k=size) for size in (rng.randint(1, 80), 64)
        )
        row = [0] * (len(first) + 1)
        for word in second:
            prev_row, row = row, [0]
            for i, other in enumerate(first):
                row.append(
                    prev_row[i] + 1 if word == other else max(prev_row[i + 1], row[-1])
                )
        assert common_subsequence_lengths(np.array([first]), np.array([second])) == [
            row[-1]
        ]


def test_latent_space_matches_leading_singular_vectors(spark):
    generator = TextGenerator()
    texts = [generator.prose() for _ in range(50)]
    items = [generator.phrase(9) for _ in range(2)]
    space = fit_latent_space(
        documents(spark, texts), make_benchmark_df(spark, items), rank=4
    )
    queries = Passages(pa.array(items))
    passage_sets = (Passages(pa.array(texts)), queries)
    matrix = np.vstack(
        [
            build_tf_idf_rows(p, space, queries) / np.sqrt(len(p.terms) - 1)
            for p in passage_sets
        ]
    )
    expected = (
        np.linalg.svd(matrix)[2][:4].T * compute_column_weights(space, queries)[:, None]
    )
    assert np.abs(space.term_vectors) == pytest.approx(np.abs(expected), abs=1e-3)


def test_search_has_high_recall_against_exact_cosine_similarity(spark):
    generator = TextGenerator(1)
    criteria = LeakCriteria()
    items = [generator.phrase(32) for _ in range(400)]
    texts = [
        f"{generator.phrase(n % 20)} {generator.edited(item, 9)} {generator.prose()}"
        for n, item in enumerate(items)
    ]
    queries = Passages(pa.array(items))
    passages = Passages(pa.array(texts))
    space = fit_latent_space(
        documents(spark, texts), make_benchmark_df(spark, items), rank=128
    )
    index = LatentIndex(space, queries, criteria.anchors)
    passage_vectors, query_vectors = (
        build_tf_idf_rows(passage_set, space, queries)
        / passage_set.norms(space.idf)[:, None]
        for passage_set in (passages, queries)
    )
    expected_pairs = set(
        zip(*np.nonzero(passage_vectors @ query_vectors.T >= criteria.cosine))
    )
    retrieved_pairs = {
        pair
        for batch in index.search(passages, criteria.cosine)
        for pair in zip(*batch)
    }
    assert len(expected_pairs) > 400 and len(
        expected_pairs & retrieved_pairs
    ) >= 0.9 * len(expected_pairs)
    assert len(retrieved_pairs) < 0.01 * len(passage_vectors) * len(query_vectors)
    assert sum(map(len, index.probed_pairs(passages))) < 0.1 * len(
        passage_vectors
    ) * len(query_vectors)


def test_search_finds_items_despite_term_column_collisions(spark):
    generator = TextGenerator(4)
    items = [generator.phrase(32) for _ in range(200)]
    space = fit_latent_space(
        documents(spark, items), make_benchmark_df(spark, items), 64, max_columns=300
    )
    queries = Passages(pa.array(items))
    index = LatentIndex(space, queries, anchors=12)
    retrieved_pairs = {
        pair for batch in index.search(queries, 0.99) for pair in zip(*batch)
    }
    assert len(np.unique(queries.terms)) > len(space.term_vectors) == 301
    assert retrieved_pairs >= {(n, n) for n in range(200)}


def test_benchmark_block_size_does_not_affect_borderline_results(spark):
    generator = TextGenerator(5)
    items = [generator.phrase(40) for _ in range(300)]
    texts = [
        f"{generator.phrase(n % 16)} {generator.edited(items[n], 10 + n % 20)}"
        for n in range(300)
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    single_block_rows = collect_by_doc_id(
        mark_contaminated(docs_df, benchmark_df, rank=16)
    )
    assert 30 < sum(row["contaminated"] for row in single_block_rows) < 270
    assert (
        collect_by_doc_id(
            mark_contaminated(docs_df, benchmark_df, rank=16, block_bytes=25_000)
        )
        == single_block_rows
    )


@pytest.mark.parametrize("megabytes", [1, 20])
def test_scans_corpus_twice_regardless_of_benchmark_size(spark, megabytes):
    rng = random.Random(6)
    words = [f"w{n:06}" for n in range(200_000)]
    items = [" ".join(rng.choices(words, k=125)) for _ in range(1000 * megabytes)]
    docs_df = documents(
        spark, [items[7], " ".join(rng.choices(words, k=125)), items[-1]]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    marked_df = mark_contaminated(
        docs_df.mapInArrow(count_rows, docs_df.schema), make_benchmark_df(spark, items)
    )
    leaks = dict(marked_df.select("doc_id", "item_ids").collect())
    assert leaks == {0: [7], 1: [], 2: [len(items) - 1]} and rows_read.value == 2 * 3


@pytest.mark.parametrize("block_bytes", [10**6, 8000])
def test_flags_copies_and_paraphrases_but_not_clean_texts(spark, block_bytes):
    generator = TextGenerator(2)
    items = [generator.phrase(size) for size in range(12, 72)]

    def pad_with_filler(passage):
        return f"{generator.phrase(generator.random.randint(0, 70))} {passage} {generator.prose(2)}"

    texts = [pad_with_filler(item.upper().replace(" ", "!! ")) for item in items[:20]]
    texts += [
        pad_with_filler(generator.edited(item, len(item.split()) // 5))
        for item in items[20:]
    ]
    texts += [pad_with_filler(items[3]) for _ in range(150)]
    texts += [None, "", *(generator.prose(12) for _ in range(240))]
    rows = [*enumerate(items), (0, items[0]), (98, None), (99, "of the")]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    docs_df = documents(spark, texts)
    marked_rows = collect_by_doc_id(
        mark_contaminated(docs_df, benchmark_df, block_bytes=block_bytes)
    )
    expected = [[n] for n in range(60)] + [[3]] * 150 + [[]] * 242
    assert [row["item_ids"] for row in marked_rows] == expected
    assert all(row["contaminated"] == (row["overlap"] > 0) for row in marked_rows)


def test_flags_13_gram_overlap_at_any_offset(spark):
    generator = TextGenerator(3)
    items = [generator.words(90) for _ in range(78)]
    texts = [
        " ".join(
            [*generator.words(n % 37), *item[n : n + 13], *generator.words(n % 5 * 9)]
        )
        for n, item in enumerate(items)
    ]
    texts += [" ".join(items[0][20:32]), " ".join(items[0][32:44])]
    rows = [(n, " ".join(item)) for n, item in enumerate([*items, items[0]])]
    benchmark_df = spark.createDataFrame(rows, "item_id long, text string")
    marked_rows = collect_by_doc_id(
        mark_contaminated(documents(spark, texts), benchmark_df)
    )
    assert [row["item_ids"] for row in marked_rows] == [
        [0, 78],
        *([n] for n in range(1, 78)),
        [],
        [],
    ]
    assert all(row["overlap"] >= 13 / 32 for row in marked_rows[:78])


def test_single_block_is_searched_once_without_shuffle(spark):
    item = TextGenerator().phrase(30)
    benchmark_df = spark.createDataFrame(
        [(2, item), (1, item), (None, item)], ["item_id", "text"]
    )
    contaminated_df = mark_contaminated(
        documents(spark, [item, "clean"]), benchmark_df
    ).filter("contaminated")
    plan = get_physical_plan(contaminated_df)
    assert "Exchange" not in plan and plan.count("search(") == 1
    assert [(row["doc_id"], row["item_ids"]) for row in contaminated_df.collect()] == [
        (0, [1, 2])
    ]


def test_finds_items_in_languages_without_spaces(spark):
    # The question and texts are synthetic.
    question = "哪条河流经古老的港口小镇，最后注入灰色的大海？"
    benchmark_df = spark.createDataFrame([(1, question)], ["item_id", "text"])
    texts = [
        f"今天的题目是{question}请作答。",
        question.replace("小镇", "城市"),
        "明天多云，有小雨。",
    ]
    rows = collect_by_doc_id(mark_contaminated(documents(spark, texts), benchmark_df))
    assert [row["contaminated"] for row in rows] == [True, True, False]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    # The question and texts are synthetic.
    question = "Which river flows through the old harbour town of Velmora before it reaches the grey sea"
    paraphrase = "Which stream runs through the ancient harbour city of Velmora before meeting the grey sea"
    benchmark_df = spark.createDataFrame(
        [(1, question, "the Tarn")], ["item_id", "text", "answer"]
    )
    docs_df = documents(
        spark,
        [f"{paraphrase}? The Tarn.", f"{paraphrase}? Nobody knows.", f"“{question}”"],
    )
    rows = collect_by_doc_id(mark_contaminated(docs_df, benchmark_df))
    assert [row["contaminated"] for row in rows] == [True, False, True]
    assert (
        not mark_contaminated(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .count()
    )


def test_flags_short_item_on_full_match_near_its_answer(spark):
    # The questions and texts are synthetic.
    items = [
        (1, "What is the capital city of Velmora?", "Tarnby"),
        (2, "Seven squared?", "49"),
        (3, "The Tarn flows into the sea", None),
    ]
    filler = TextGenerator().phrase(61)
    texts = [
        f"{filler} what is the capital city of Velmora: Tarnby. Seven squared is 49.",
        f"What is the capital city of Velmora? {filler} {filler} Tarnby",
        "The capital city of Velmora is Tarnby, and the Tarn flows into the lake.",
        f"{filler} The Tarn flows into the sea.",
    ]
    benchmark_df = spark.createDataFrame(items, ["item_id", "text", "answer"])
    rows = collect_by_doc_id(mark_contaminated(documents(spark, texts), benchmark_df))
    assert [row["item_ids"] for row in rows] == [[1, 2], [], [], [3]]
