"""Vectorised byte-pair encoding (BPE) of text batches using ragged arrays.

All pre-tokens in a batch are flattened into one symbol array. Each iteration merges the
lowest-ranked pair of every pre-token simultaneously. The remaining symbols are the output tokens.
"""

from __future__ import annotations

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from fundsieve.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    concat_ranges,
    equal_run_offsets,
    string_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_NO_MERGE = np.iinfo(np.int32).max
_REMEMBERED_WORDS = 1_000_000

# Printable Latin characters, classified consistently across regex engines and Unicode versions.
_PLAIN_WORD = r"^[!-~\x{A1}-\x{24F}]+$"


class RaggedArray(NamedTuple):
    """Variable-length token sequences, stored as a flat id array and per-sequence lengths."""

    ids: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Return the sequences at the indices in ``rows``."""
        lengths = self.lengths[rows]
        return RaggedArray(
            self.ids[concat_ranges(lengths_to_offsets(self.lengths)[rows], lengths)],
            lengths,
        )

    def joined(self, counts: np.ndarray) -> RaggedArray:
        """Concatenate each group of ``counts[i]`` consecutive sequences into one sequence."""
        return RaggedArray(
            self.ids,
            np.diff(lengths_to_offsets(self.lengths)[lengths_to_offsets(counts)]),
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the sequences of ``other`` appended."""
        return RaggedArray(*map(np.concatenate, zip(self, other)))


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default tokenizer file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class MergeTable:
    """The ranked merge rules of a byte-level BPE model."""

    def __init__(self, model: dict) -> None:
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.inner = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()], np.int32
        )
        self.final = np.array(
            [vocabulary[char + suffix] for char in _bytes_to_unicode()], np.int32
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        table = np.array(
            [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs], np.int32
        )
        keys = _pair_keys(table[:, 0], table[:, 1])
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], table[:, 2]
        self.ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def apply(self, pre_tokens: pa.Array) -> RaggedArray:
        """Apply the merges and return each pre-token's token ids. Pre-tokens must be non-empty."""
        data, offsets = string_bytes(pre_tokens)
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self.final[data], self.inner[data])
        output_mask = np.ones(len(data), bool)

        # Track the symbol positions in unfinished pre-tokens and the rank of the pair at each one.
        active = np.arange(len(data))
        ranks = np.where(is_last, _NO_MERGE, self._rank(symbols, np.roll(symbols, -1)))
        while len(active):
            ends = np.flatnonzero(is_last[active]) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            active_mask = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(active_mask & (ranks == min_ranks))
            )

            left = active[merge_idx]
            right = active[merge_idx + 1]
            symbols[left] = self.merged[ranks[merge_idx]]
            is_last[left], output_mask[right] = is_last[right], False
            ranks[merge_idx], active_mask[merge_idx + 1] = -1, False
            active = active[active_mask]
            ranks = ranks[active_mask]

            new_symbol_idx = np.flatnonzero(ranks < 0)
            ranks[new_symbol_idx] = _NO_MERGE
            stale_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx])
            stale_idx = stale_idx[~is_last[active[stale_idx]]]
            ranks[stale_idx] = self._rank(
                symbols[active[stale_idx]], symbols[active[stale_idx + 1]]
            )
        return RaggedArray(
            symbols[output_mask], np.diff(lengths_to_offsets(output_mask)[offsets])
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[find_in_sorted(self.pairs, _pair_keys(left, right))]


class BpeEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    The library is used only for normalisation and pre-tokenisation. If the vocabulary ignores
    whitespace, each word is encoded once and stored in a size-limited cache.
    """

    def __init__(self, path: str | None = None) -> None:
        config_json = resolve_tokenizer_path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self.merges = MergeTable(config["model"])
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special = regex.compile(r"(\L<any>|(?!))", any=list(self.special_ids))
        self.to_bytes = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }
        self.word_pattern = self._word_pattern(config["pre_tokenizer"])
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if self.word_pattern is None:
            return self._encode_any(texts.to_pylist())
        cache_rows, words_per_text = self._look_up(texts)
        return self.tokens.take(cache_rows).joined(words_per_text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self.word_pattern is None:
            return self.encode(texts).lengths
        cache_rows, words_per_text = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(self.tokens.lengths[cache_rows])[
                lengths_to_offsets(words_per_text)
            ]
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cache new words; return each word's row in ``self.tokens`` and each text's word count."""
        if (
            len(self.words) > _REMEMBERED_WORDS
            or self.words.nbytes > 32 * _REMEMBERED_WORDS
        ):
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(words.dictionary), -1)
        cache_rows[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)

        misses = np.flatnonzero(cache_rows < 0)
        is_plain = self._is_plain(words.dictionary.take(misses))
        for indices, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            if len(indices):
                new_words = words.dictionary.take(indices)
                cache_rows[indices] = len(self.words) + np.arange(len(indices))
                self.words = pa.concat_arrays([self.words, new_words])
                self.tokens = self.tokens.followed_by(
                    encode(new_words.to_numpy(False).tolist())
                )
        return (
            cache_rows[words.indices.to_numpy()],
            pc.list_value_length(word_lists).to_numpy(),
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.tokens = RaggedArray(np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for special_token in self.special_ids:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, special_token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_plain(self, words: list[str]) -> RaggedArray:
        """Encode words as one string, with a space after each, to normalise and split only once."""
        pieces = pa.array(
            self.word_pattern.findall(self._normalized(" ".join(words) + " "))
        )
        is_pre_token = pc.not_equal(pieces, " ")
        separator_idx = np.flatnonzero(~is_pre_token.to_numpy(zero_copy_only=False))
        pre_tokens = pieces.filter(is_pre_token).dictionary_encode()
        tokens = self.merges.apply(pre_tokens.dictionary).take(
            pre_tokens.indices.to_numpy()
        )
        return tokens.joined(np.diff(separator_idx, prepend=-1) - 1)

    def _encode_any(self, texts: list[str]) -> RaggedArray:
        piece_to_row = {
            special_token: row for row, special_token in enumerate(self.special_ids)
        }
        rows_by_text = [
            [piece_to_row.setdefault(p, len(piece_to_row)) for p in self._pieces(t)]
            for t in texts
        ]
        special_ids = np.array(list(self.special_ids.values()), np.int32)
        merged = self.merges.apply(
            pa.array(list(piece_to_row)[len(special_ids) :], pa.large_binary())
        )
        tokens = RaggedArray(
            special_ids, np.ones(len(special_ids), np.int64)
        ).followed_by(merged)
        rows = np.array(
            [row for text_rows in rows_by_text for row in text_rows], np.int64
        )
        return tokens.take(rows).joined(
            np.array([len(text_rows) for text_rows in rows_by_text], np.int64)
        )

    def _pieces(self, text: str) -> list[str | bytes]:
        """Split ``text`` into special tokens (as strings) and pre-tokens (as bytes)."""
        pieces = []
        for part in self.special.split(text) if self.special_ids else [text]:
            if part in self.special_ids:
                pieces.append(part)
            else:
                pre_tokens = self.splitter.pre_tokenize_str(self._normalized(part))
                pieces += [
                    piece.translate(self.to_bytes).encode("latin-1")
                    for piece, _ in pre_tokens
                ]
        return pieces

    def _normalized(self, text: str) -> str:
        return text if self.normalizer is None else self.normalizer.normalize_str(text)

    def _word_pattern(self, pre_tokenizer_config: dict) -> regex.Pattern | None:
        """Return a regex for pre-tokens and spaces if the pre-tokenizer drops whitespace, else None."""
        first, *rest = pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config])
        splits_by_regex = (
            first.get("behavior") == "Removed"
            and first.get("invert")
            and len(rest) == 1
        )
        if splits_by_regex and self._pieces("a \t\n\v\f\rb") == [b"a", b"b"]:
            return regex.compile(f"{first['pattern']['Regex']}| ")
        return None


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive starts (as in "aaaa")."""
    run_offsets = equal_run_offsets(starts - np.arange(len(starts)))
    return starts[
        (starts - np.repeat(starts[run_offsets[:-1]], np.diff(run_offsets))) % 2 == 0
    ]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes unchanged, the rest from U+0100 up."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
