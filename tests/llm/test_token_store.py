"""Test the token store against the tokenizers library and linear scans of the token stream."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundsieve.errors import InputError
from fundsieve.llm.bpe import resolve_tokenizer_path
from fundsieve.llm.queries import read_table, stored_token_digests
from fundsieve.llm.token_store import TokenStore, write_token_store
from fundsieve.llm.wavelet_matrix import WaveletMatrix
from tests.comparison import assert_rows_equal
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id

_rng = np.random.default_rng(0)
SEQUENCES = {
    "one token": [7],
    "one id": [3] * 1024,
    "even": _rng.integers(0, 70_000, 5000),
    "skewed": _rng.zipf(1.3, 20_000) % 49_000,
    "deep": _rng.permutation(np.repeat(np.arange(18), 2 ** np.arange(18))),
}


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a token store with several shards per range, and each document's token IDs."""
    generator = TextGenerator()
    texts = [
        None,
        "",
        generator.prose(200),
        *(generator.prose() for _ in range(80)),
        "<|endoftext|> é",
    ]
    store_dir = str(tmp_path_factory.mktemp("tokens") / "store")
    write_token_store(documents(spark, texts), store_dir, shard_tokens=900)
    return TokenStore(spark, store_dir), encode_texts(texts)


@pytest.mark.parametrize("name", SEQUENCES)
def test_wavelet_matrix_matches_uncompressed_sequence(name):
    ids = np.array(SEQUENCES[name])
    matrix = WaveletMatrix.of(ids)
    ends = np.arange(len(ids) + 1)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(ends[-2::-1]), ids[::-1])
    for token_id in (ids[0], ids[-1], ids.min(), ids.max(), 99_999):
        positions = np.flatnonzero(ids == token_id)
        assert np.array_equal(
            matrix.rank(token_id, ends), np.searchsorted(positions, ends)
        )
        assert np.array_equal(
            matrix.select(token_id, np.arange(len(positions))), positions
        )

    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert sum(plane.size for plane in matrix.planes) <= (entropy + 1) * len(ids)


def test_documents_round_trip_in_order(corpus):
    store, ids = corpus
    rows = collect_by_doc_id(store.documents())
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in rows] == ids
    assert [row["start"] + row["n_tokens"] for row in rows] == [
        *accumulate(map(len, ids))
    ]


def test_supports_random_access_by_position(spark, corpus):
    store, stream = corpus[0], [*chain(*corpus[1])]
    valid_positions = [*range(0, len(stream), 7), len(stream) - 1]
    lookup_rows = [
        (position,) for position in (*valid_positions, 0, -1, len(stream), None)
    ]
    actual = store.tokens_at(spark.createDataFrame(lookup_rows, "position int"))
    assert_rows_equal(
        actual, {(position, stream[position]) for position in valid_positions}
    )


@pytest.mark.parametrize(
    "first, end", [(0, 10**9), (1234, 9876), (50, 50), (10**8, 10**9)]
)
def test_range_counts_and_occurrences_match_linear_scan(corpus, first, end):
    store, ids = corpus
    stream = [*chain(*ids)]
    query_ids = {1, stream[5], stream[2000], 48_000}
    expected = [(token_id, stream[first:end].count(token_id)) for token_id in query_ids]
    assert_rows_equal(store.counts([*query_ids], first, end), expected)

    (top_bigram, _), starts = Counter(zip(stream, stream[1:])).most_common()[0], [0]
    starts += accumulate(map(len, ids))
    for phrase in ([1], [1, 1], [*top_bigram]):
        expected = [
            (starts[doc_id] + offset, doc_id, offset)
            for doc_id, tokens in enumerate(ids)
            for offset in range(len(tokens))
            if tokens[offset : offset + len(phrase)] == phrase
            and first <= starts[doc_id] + offset < end
        ]
        assert_rows_equal(store.occurrences(phrase, first, end), expected)


def test_null_doc_ids_sort_first_and_duplicates_are_preserved(spark, folder):
    rows = [(5, "a b", 0, 0), (None, "c", 0, 0), (5, "a b", 0, 0), (-3, None, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source int, start int")
    actual = write_token_store(docs, folder).documents().drop("ids")
    assert_rows_equal(actual, [(None, 0, 2), (-3, 2, 1), (5, 3, 3), (5, 6, 3)])


def test_accepts_empty_store_and_rejects_incomplete_store(spark, folder):
    with pytest.raises(InputError):
        TokenStore(spark, folder)
    store = write_token_store(documents(spark, []), folder)
    assert store.documents().collect() == store.occurrences([1]).collect() == []
    assert_rows_equal(store.counts([1]), [(1, 0)])


def test_sample_corpus_compresses_well_below_two_bytes_per_token(
    spark, data_root, folder
):
    data_dir = str(data_root / "sf0.01")
    ids = encode_texts(
        row["text"]
        for row in collect_by_doc_id(read_table(spark, data_dir, "documents"))
    )
    starts = [0, *accumulate(map(len, ids))]
    assert [
        row[1:]
        for row in collect_by_doc_id(stored_token_digests(spark, data_dir, folder))
    ] == [
        (start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for start, tokens in zip(starts, ids)
    ]
    assert (
        sum(file.stat().st_size for file in Path(folder).rglob("*.parquet"))
        < 1.3 * starts[-1]
    )
