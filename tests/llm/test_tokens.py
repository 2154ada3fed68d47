"""Test vectorized BPE encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundsieve.llm import bpe
from fundsieve.llm.packing import assemble_sequences, pack_documents
from fundsieve.llm.queries import packed_pieces, read_table, token_counts
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id

EDGE_STRINGS = [
    *(
        "",
        " ",
        "\n\n",
        "it's",
        "'LL",
        "12345",
        "İstanbul",
        "ΟΔΟΣ",
        "é",
        "́",
        "ß",
        "😀",
    ),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "\xa0",
        "\x85",
        "\x1c",
        "\0",
        "\xad",
    ),
    *("aaaaaaa", "!!!!!!!!!", "ab" * 40, "中文", " ", "½²"),
]
LATIN = st.characters(max_codepoint=600)
FRAGMENTS = st.sampled_from(EDGE_STRINGS) | st.text(max_size=5) | st.text(LATIN)


def reference_token_ids(texts, name=bpe.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(bpe.resolve_tokenizer_path().with_name(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [bpe.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = str(bpe.resolve_tokenizer_path().with_name(name))
    encoder = bpe.BpeEncoder(path)
    reference = Tokenizer.from_file(path)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.lists(st.lists(FRAGMENTS, max_size=8).map("".join), min_size=1, max_size=5)
    )
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert ids.tolist() == sum(expected, [])
        assert (
            lengths.tolist()
            == encoder.count(pa.array(texts)).tolist()
            == [*map(len, expected)]
        )

    assert_matches_reference()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 100)
    encoder = bpe.BpeEncoder()
    generator = TextGenerator()
    texts = [generator.prose() for _ in range(8)] + ["".join(generator.words(3000))]
    assert [
        encoder.encode(pa.array([text])).ids.tolist() for text in texts
    ] == reference_token_ids(texts)


def test_sample_corpus_token_counts_and_packing_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        row["text"]
        for row in collect_by_doc_id(read_table(spark, data_dir, "documents"))
    ]
    expected = reference_token_ids(texts)
    assert [row[1:] for row in collect_by_doc_id(token_counts(spark, data_dir))] == [
        (len(text.encode()), len(ids), len(ids) > 2048)
        for text, ids in zip(texts, expected)
    ]
    position = 0
    for piece in sorted(packed_pieces(spark, data_dir).collect()):
        ids = [*expected[piece["doc_id"]], 2]
        piece_ids = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        assert piece[3:] == (zlib.crc32(piece_ids), len(ids), *divmod(position, 4096))
        position += piece["length"]
    assert position == sum(len(ids) + 1 for ids in expected)


@pytest.mark.parametrize("length", [1, 8, 100])
def test_packed_sequences_concatenate_documents_in_order(unbroadcast, length):
    generator = TextGenerator()
    texts = ["a b c d e f g", None, "", *(generator.phrase(n) for n in range(1, 25))]
    stream = [token for ids in reference_token_ids(texts) for token in (*ids, 2)]
    pieces = pack_documents(documents(unbroadcast, texts), length)
    sequences = sorted(assemble_sequences(pieces, length, pad_id=7).collect())
    ids = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    assert ids.tolist() == stream + [7] * (-len(stream) % length)
    doc_order = [
        b["doc_id"] for row in sequences for b in row["boundaries"] if b["start"] == 0
    ]
    assert doc_order == list(range(len(texts)))
