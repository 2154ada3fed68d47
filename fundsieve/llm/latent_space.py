"""A latent semantic space of passages, fitted with a distributed randomised SVD.

Texts are split into 32-word passages with 50% overlap. The factorised matrix has a TF-IDF row for
every corpus and query passage, and a column for every query term. Other terms cannot contribute to
a dot product with a query, so they only affect a passage's norm.

Fitting takes one pass over the corpus (Halko, Martinsson and Tropp, 2011; Tropp et al., 2017). Each
task multiplies the Gram matrix of its rows by a random sign matrix and counts passage frequencies
in the same pass. The sums are integers, so they do not depend on the partitioning.

Query vectors are stored in an inverted index, keyed by their rarest terms (Zhang et al., 2023). A
passage is compared only with the vectors indexed under one of its own terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundsieve.llm.arrays import (
    Words,
    iter_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    ranks,
    equal_run_offsets,
)
from fundsieve.llm.packets import Batches, sum_vectors

HALF_PASSAGE_WORDS = 16
PASSAGE_WORDS = 2 * HALF_PASSAGE_WORDS
MAX_TERM_COLUMNS = 2**15

_TERM_BITS = 20
_PADDING_TERM = 2**_TERM_BITS
_OVERSAMPLING = 16
_CHUNK_BYTES = 256 * 1024
_POSTINGS_BATCH_SIZE = 2**18
_PAIR_BATCH_SIZE = 2**10

# Cap the IDF of rare terms. A query that leaked into much of the corpus has frequent terms as a
# result, and must not be outweighed by the rare terms around it.
_MAX_IDF = 7.0

_WORD_BYTES = np.array([byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)])
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
# Kana and Han characters, which are written without spaces between words.
_CJK_PATTERN = r"[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]"


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation. A Kana or Han character is a word."""
    spaced = pc.replace_substring_regex(
        texts, f"{_WIDE_PUNCTUATION}|({_CJK_PATTERN})", r" \1 "
    )
    return Words(pc.utf8_lower(spaced), _WORD_BYTES)


class Passages:
    """The overlapping passages of a batch of texts.

    ``terms`` has one row of distinct term hashes per half-passage, plus a final padding row.
    Passage ``i`` consists of the halves ``left[i]`` and ``right[i]``, belongs to text ``rows[i]``
    and covers ``hashes[starts[i]:ends[i]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = tokenize_normalized(texts)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        n_halves = -(-words.counts // HALF_PASSAGE_WORDS)
        half_offsets = lengths_to_offsets(n_halves)
        self.terms = np.full(
            (half_offsets[-1] + 1, HALF_PASSAGE_WORDS), _PADDING_TERM, np.int32
        )
        flat_indices = concat_ranges(
            half_offsets[:-1] * HALF_PASSAGE_WORDS, words.counts
        )
        self.terms.ravel()[flat_indices] = self.hashes >> (64 - _TERM_BITS)
        self.terms.sort(axis=1)
        self.terms[:, 1:][self.terms[:, 1:] == self.terms[:, :-1]] = _PADDING_TERM

        n_passages = n_halves - (n_halves > 1)
        self.rows = parent_indices(n_passages)
        self.left = concat_ranges(half_offsets[:-1], n_passages)
        self.right = np.where(n_halves[self.rows] > 1, self.left + 1, -1)
        self.starts = self.bounds[self.rows] + ranks(n_passages) * HALF_PASSAGE_WORDS
        self.ends = np.minimum(self.starts + PASSAGE_WORDS, self.bounds[self.rows + 1])

    def times(self, columns: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term counts by ``matrix``, using row ``columns[t]`` for term ``t``."""
        half_sums = np.zeros((len(self.terms), matrix.shape[1]), matrix.dtype)
        for row_indices in columns[self.terms].T:
            half_sums += matrix.take(row_indices, axis=0)
        return half_sums[self.left] + half_sums[self.right]

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector. A term in both halves has TF 2."""
        terms = self._sorted_terms()
        squares = idf[terms] ** 2
        duplicate_squares = squares[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        return np.sqrt(squares.sum(axis=1) + 2 * duplicate_squares.sum(axis=1))

    def distinct_terms(self) -> np.ndarray:
        """Return one row of terms per passage, with duplicates replaced by padding."""
        terms = self._sorted_terms()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING_TERM
        return terms

    def _sorted_terms(self) -> np.ndarray:
        return np.sort(
            np.hstack([self.terms[self.left], self.terms[self.right]]), axis=1
        )


class LatentSpace(NamedTuple):
    """A fitted latent space.

    Term ``t`` maps to ``term_vectors[columns[t]]`` and occurs in ``frequencies[t]`` half-passages.
    """

    columns: np.ndarray
    frequencies: np.ndarray
    idf: np.ndarray
    term_vectors: np.ndarray

    def fold_in(self, passages: Passages) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space."""
        return passages.times(self.columns, self.term_vectors)


class LatentIndex:
    """An inverted index of query passage vectors, each keyed by its ``anchors`` rarest terms.

    Whether a pair matches depends only on the two passages and the space, not on other queries.
    """

    def __init__(self, space: LatentSpace, queries: Passages, anchors: int) -> None:
        self.space, self.queries = space, queries
        self.probes = space.fold_in(queries)
        # Rescale for the norm lost in projection, so that a query has cosine 1 with itself, and
        # for query length, since a short query covers only part of a passage.
        squared_norms = np.maximum(
            np.einsum("ij,ij->i", self.probes, self.probes), 1e-6
        )
        length_factors = np.sqrt((queries.ends - queries.starts) / PASSAGE_WORDS)
        self.probes *= (queries.norms(space.idf) / squared_norms / length_factors)[
            :, None
        ]

        terms = queries.distinct_terms()
        rarest_first = np.argsort(
            space.frequencies[terms] + (terms == _PADDING_TERM), axis=1, kind="stable"
        )
        terms = np.take_along_axis(terms, rarest_first[:, :anchors], axis=1)
        query_ids = np.nonzero(terms != _PADDING_TERM)[0]
        anchor_terms = terms[terms != _PADDING_TERM]
        self.postings = query_ids[np.argsort(anchor_terms)].astype(np.int32)
        self.list_bounds = lengths_to_offsets(
            np.bincount(anchor_terms, minlength=_PADDING_TERM + 1)
        ).astype(np.int32)

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (passage, query passage) indices with cosine at least ``min_cosine``."""
        vectors = self.space.fold_in(passages)
        vectors /= passages.norms(self.space.idf)[:, None]

        def is_similar(passage_ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
            return (
                np.einsum("ij,ij->i", vectors[passage_ids], self.probes[query_ids])
                >= min_cosine
            )

        for pairs in self.probed_pairs(passages):
            yield from iter_pair_batches(
                pairs[
                    np.hstack(
                        [is_similar(*batch) for batch in iter_pair_batches(pairs)]
                    )
                ]
            )

    def probed_pairs(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield distinct (passage, query) candidates from the index, packed as two 32-bit ids."""
        terms = passages.distinct_terms()
        posting_starts = self.list_bounds[terms]
        sizes = self.list_bounds[terms + 1] - posting_starts
        totals = sizes.sum(axis=1)
        batch_offsets = equal_run_offsets(
            lengths_to_offsets(totals)[:-1] // _POSTINGS_BATCH_SIZE
        )
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            query_ids = self.postings[
                concat_ranges(
                    posting_starts[start:end].ravel(), sizes[start:end].ravel()
                )
            ]
            if len(query_ids):
                pairs = np.sort(
                    (start + parent_indices(totals[start:end])) << 32 | query_ids
                )
                yield pairs[equal_run_offsets(pairs)[:-1]]


def iter_pair_batches(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack pairs into their high and low 32 bits, one batch at a time."""
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        yield np.divmod(pairs[start : start + _PAIR_BATCH_SIZE], 2**32)


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int,
    max_columns: int = MAX_TERM_COLUMNS,
) -> LatentSpace | None:
    """Fit the top ``rank`` components of the passages in both DataFrames' ``text`` columns.

    The queries get the same total weight as the corpus, which would otherwise dominate. If they
    have more than ``max_columns`` terms, rarer terms share columns, which bounds the size of the
    space without dropping any term. Returns ``None`` if the queries contain no words.
    """
    query_frequencies = _sum_over_passages(
        queries, _PADDING_TERM + 1, _add_frequencies
    )[:_PADDING_TERM]
    if not query_frequencies.any():
        return None
    columns = _assign_term_columns(query_frequencies, max_columns)
    shape = (columns[_PADDING_TERM] + 1, rank + _OVERSAMPLING)
    signs = np.random.default_rng(0).choice(np.array([-1, 1], np.int8), shape)
    signs[-1] = 0

    def accumulate_stats(passages: Passages, sums: np.ndarray) -> None:
        _add_frequencies(passages, sums)
        _add_sketch(passages, columns, signs, sums[_PADDING_TERM + 1 :].reshape(shape))

    dataset_sums = [
        _sum_over_passages(df, _PADDING_TERM + 1 + signs.size, accumulate_stats)
        for df in (corpus, queries)
    ]
    frequencies = sum(sums[: _PADDING_TERM + 1] for sums in dataset_sums)
    idf = np.minimum(
        1 + np.log(frequencies[_PADDING_TERM] / np.maximum(frequencies, 1)), _MAX_IDF
    )
    idf[_PADDING_TERM] = 0
    sketch = sum(
        sums[_PADDING_TERM + 1 :].reshape(shape) / max(sums[_PADDING_TERM], 1)
        for sums in dataset_sums
    )
    # Weighting the columns afterwards equals sketching the TF-IDF matrix with rescaled signs.
    weights = (np.bincount(columns, idf) / np.bincount(columns))[:, None]
    weights[-1] = 0
    basis = _top_singular_vectors(weights * sketch, signs.T @ sketch, rank)
    term_vectors = (weights * basis).astype(np.float32)
    return LatentSpace(columns, frequencies, idf.astype(np.float32), term_vectors)


def _assign_term_columns(frequencies: np.ndarray, max_columns: int) -> np.ndarray:
    """Map observed terms to columns by descending frequency, and all others to one extra column."""
    vocabulary = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    indices = np.arange(len(vocabulary))
    n_dedicated = max_columns // 2
    indices[n_dedicated:] = n_dedicated + (indices[n_dedicated:] - n_dedicated) % (
        max_columns - n_dedicated
    )
    columns = np.full(_PADDING_TERM + 1, indices.max() + 1, np.int32)
    columns[vocabulary] = indices
    return columns


def _sum_over_passages(
    texts: DataFrame, length: int, accumulate: Callable[[Passages, np.ndarray], None]
) -> np.ndarray:
    """Aggregate all passages of ``texts`` into one vector using ``accumulate``."""

    def accumulate_batches(batches: Batches, sums: np.ndarray) -> None:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            accumulate(Passages(chunk["text"]), sums)

    return sum_vectors(texts.select("text"), length, accumulate_batches)


def _add_frequencies(passages: Passages, sums: np.ndarray) -> None:
    """Add each term's half-passage count to ``sums``. The padding index counts all halves."""
    np.add.at(sums, passages.terms[passages.terms != _PADDING_TERM], 1)
    sums[_PADDING_TERM] += len(passages.terms) - 1


def _add_sketch(
    passages: Passages, columns: np.ndarray, signs: np.ndarray, sketch: np.ndarray
) -> None:
    """Add ``counts.T @ counts @ signs`` to ``sketch``, where ``counts`` is passages by terms."""
    projected = passages.times(columns, signs)
    half_sums = np.zeros((len(passages.terms), signs.shape[1]), np.int8)
    half_sums[passages.left] += projected
    half_sums[passages.right] += projected

    term_columns = columns[passages.terms.ravel()]
    entries = np.flatnonzero(term_columns < len(signs) - 1)
    entries = entries[np.argsort(term_columns[entries])]
    starts = equal_run_offsets(term_columns[entries])[:-1]
    totals = np.add.reduceat(
        half_sums.take(entries // HALF_PASSAGE_WORDS, axis=0), starts, dtype=np.int32
    )
    sketch[term_columns[entries[starts]]] += totals


def _top_singular_vectors(
    sketch: np.ndarray, core: np.ndarray, rank: int
) -> np.ndarray:
    """Compute a matrix's top right singular vectors from the Nystrom sketch of its Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(core)
    is_significant = eigenvalues > 1e-10 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[0][:, :rank]
