"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Each corpus passage is searched against a latent semantic index of the benchmark. Candidate matches
are then verified using the word-level longest common subsequence (LCS) and whether the item's answer
appears nearby. Long n-grams are also matched by hash, because a passage containing a verbatim
excerpt is not necessarily close to the item in latent space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from fundsieve.llm.arrays import (
    iter_chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    equal_run_offsets,
    rolling_hashes,
)
from fundsieve.llm.frames import (
    annotate,
    select_keyed_texts,
    store,
    text_or_empty,
    unique_column_name,
)
from fundsieve.llm.latent_space import (
    HALF_PASSAGE_WORDS,
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    fit_latent_space,
    iter_pair_batches,
    tokenize_normalized,
)
from fundsieve.llm.packets import broadcast_with_code
from fundsieve.plans.frames import stack

BLOCK_BYTES = 24 * 1024 * 1024

_TRAILING_WORDS = 4
_CHUNK_BYTES = 128 * 1024
_FILTER_BITS = 22
_LEAKS_SCHEMA = "array<struct<item_id: long, overlap: double>>"


class LeakCriteria(NamedTuple):
    """Thresholds for flagging a document passage as a leak of a benchmark item's passage.

    A document passage is a candidate if it contains one of the item passage's ``anchors`` rarest
    words and their latent similarity meets the ``cosine`` threshold. It must then contain at least
    ``min_words`` of the item's words in order, covering the fraction ``overlap`` of the item passage,
    or just ``overlap_with_answer`` if the answer appears nearby. Regardless of similarity and
    overlap, a passage is also flagged if it contains ``verbatim_words`` consecutive words of the
    item, or an entire item shorter than ``min_words`` words with the answer nearby.
    """

    cosine: float = 0.35
    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    min_words: int = 8
    verbatim_words: int = 13
    anchors: int = 12


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 128,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``contaminated``, the leaked ``item_ids``, and the maximum ``overlap`` (0 if none).

    ``benchmark`` needs ``item_id`` and ``text`` columns, and ``answer`` is optional; if an item has
    none, its trailing words are used as the answer. Case and punctuation are ignored. Null and empty
    texts on either side never match. Neither do items of four words or fewer with no ``answer``,
    since the inferred answer would be the entire item.

    The latent space for all items is fitted in one corpus scan. Items are then indexed and broadcast
    in blocks of about ``block_bytes`` of text. Each block needs ten times that in memory and one
    corpus scan. Block size does not affect the result. The last block is matched without a shuffle.
    If there are earlier blocks, the documents are shuffled once to join in their matches.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    leaks_col = unique_column_name(docs, "_leaks")
    no_leaks = array().cast(_LEAKS_SCHEMA)
    previous_results, current_leaks = [], no_leaks
    for matcher in _iter_block_matchers(texts, benchmark, criteria, rank, block_bytes):
        if current_leaks is not no_leaks:
            leak = explode(current_leaks).alias("leak")
            previous_results.append(store(texts.select("doc_id", "doc_key", leak)))
        current_leaks = _find_leaks(spark, matcher)

    marked = docs.withColumn(leaks_col, current_leaks)
    if previous_results:
        by_document = stack(*previous_results).groupBy("doc_id", "doc_key")
        previous_leaks = store(by_document.agg(collect_set("leak").alias("leaks")))

        def merge_previous_leaks(previous: Column) -> dict[str, Column]:
            return {leaks_col: concat(leaks_col, coalesce(previous["leaks"], no_leaks))}

        marked = annotate(marked, previous_leaks, merge_previous_leaks)

    leaks = col(leaks_col)
    output_columns = {
        "contaminated": size(leaks) > 0,
        "item_ids": sort_array(array_distinct(array_compact(leaks["item_id"]))),
        "overlap": coalesce(array_max(leaks["overlap"]), lit(0.0)),
    }
    return marked.withColumns(output_columns).drop(leaks_col)


def common_subsequence_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length of each row of ``first`` and the matching 64-word row of ``second``.

    Uses the bit-parallel algorithm (Hyyro, 2004), which stores a row of the dynamic programming
    table in one integer, vectorised across all pairs.
    """
    is_equal = first[:, :, None] == second[:, None, :]
    dp_row = np.full(len(first), 2**64 - 1, np.uint64)
    for match_mask in (
        np.packbits(is_equal, bitorder="little").view("<u8").reshape(first.shape).T
    ):
        matches = dp_row & match_mask
        dp_row = dp_row + matches | dp_row - matches
    return np.bitwise_count(~dp_row)


def _iter_block_matchers(
    texts: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria,
    rank: int,
    block_bytes: int,
) -> Iterator[_BlockMatcher]:
    """Lazily build a matcher for each benchmark block that contains at least one word."""
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    items = benchmark.select(
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(answer, lit("")).alias("answer"),
    ).distinct()
    latent_space = fit_latent_space(texts, items, rank)
    if latent_space is None:
        return
    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        in_block = pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        block = (
            items.filter(in_block)
            .toArrow()
            .sort_by([(c, "ascending") for c in items.columns])
        )
        queries = Passages(block["text"].combine_chunks())
        if len(queries.rows):
            yield _BlockMatcher(
                LatentIndex(latent_space, queries, criteria.anchors), block, criteria
            )


def _find_leaks(spark: SparkSession, matcher: _BlockMatcher) -> Column:
    """Broadcast one block's matcher and return a column of the leaks in each row's ``text``."""
    broadcast_matcher = broadcast_with_code(spark, matcher)

    def match_chunk(texts: pa.Array) -> pa.Array:
        empty_result = (
            np.zeros(0, np.int64),
            pa.array([], pa.int64()),
            pa.array([], pa.float64()),
        )
        rows, *fields = zip(
            empty_result, *broadcast_matcher.value.leaks(Passages(texts))
        )
        leaks = pa.StructArray.from_arrays(
            [*map(pa.concat_arrays, fields)], ["item_id", "overlap"]
        )
        rows = np.concatenate(rows)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, leaks.take(np.argsort(rows, kind="stable"))
        )

    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch([texts], ["text"])], _CHUNK_BYTES)
        return pa.concat_arrays([match_chunk(chunk["text"]) for chunk in chunks])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return find_leaks_udf.asNondeterministic()(text_or_empty())


class _BlockMatcher:
    """Matches corpus passages against one indexed block of benchmark items."""

    def __init__(
        self, index: LatentIndex, items: pa.Table, criteria: LeakCriteria
    ) -> None:
        self.index, self.criteria = index, criteria
        self.item_ids = items["item_id"].combine_chunks()
        answer_tokens = tokenize_normalized(items["answer"].combine_chunks())
        hashed_texts = np.split(index.queries.hashes, index.queries.bounds[1:-1])
        self.item_words = [len(text) for text in hashed_texts]
        self.answers = [
            (answer if len(answer) else text[-_TRAILING_WORDS:]).tobytes()
            for answer, text in zip(
                np.split(answer_tokens.hashes(), answer_tokens.bounds[1:-1]),
                hashed_texts,
            )
        ]
        self.excerpts = _NgramIndex(
            *_hash_ngrams(index.queries, criteria.verbatim_words)
        )

        # A short item is a single passage. If it has no explicit answer, it must be longer than
        # the trailing words used as its answer.
        word_counts = np.array(self.item_words)
        has_question = word_counts > np.where(answer_tokens.counts, 0, _TRAILING_WORDS)
        is_short = has_question & (word_counts < criteria.min_words)
        short_lengths = np.where(is_short, word_counts, 0)[index.queries.rows]
        self.short_items = {}
        for length in np.unique(word_counts[is_short]).tolist():
            hashes, query_idx = _hash_ngrams(index.queries, length)
            is_full_item = short_lengths[query_idx] == length
            self.short_items[length] = _NgramIndex(
                hashes[is_full_item], query_idx[is_full_item]
            )

    def leaks(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Yield the row indices, item ids and overlaps of verbatim matches and verified candidates."""
        queries = self.index.queries
        criteria = self.criteria
        for length, ngram_index in self.short_items.items():
            for passage_idx, query_idx in ngram_index.matches(
                *_hash_ngrams(passages, length)
            ):
                item_idx = queries.rows[query_idx]
                is_leak = np.array(
                    [
                        self._has_answer(passages, *pair)
                        for pair in zip(passage_idx, item_idx)
                    ]
                )
                rows = passages.rows[passage_idx[is_leak]]
                yield rows, self.item_ids.take(item_idx[is_leak]), pa.array(
                    np.ones(len(rows))
                )
        for passage_idx, query_idx in self.excerpts.matches(
            *_hash_ngrams(passages, criteria.verbatim_words)
        ):
            _, overlap = self._shared(passages, passage_idx, query_idx)
            yield passages.rows[passage_idx], self.item_ids.take(
                queries.rows[query_idx]
            ), pa.array(overlap)
        for passage_idx, query_idx in self.index.search(passages, criteria.cosine):
            lcs_lengths, overlap = self._shared(passages, passage_idx, query_idx)
            item_idx = queries.rows[query_idx]
            is_leak = (lcs_lengths >= criteria.min_words) & (
                overlap >= criteria.overlap_with_answer
            )
            for i in np.flatnonzero(is_leak & (overlap < criteria.overlap)):
                is_leak[i] = self._has_answer(passages, passage_idx[i], item_idx[i])
            if is_leak.any():
                rows = passages.rows[passage_idx[is_leak]]
                yield rows, self.item_ids.take(item_idx[is_leak]), pa.array(
                    overlap[is_leak]
                )

    def _shared(
        self, passages: Passages, passage_idx: np.ndarray, query_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCS length, in words and as a fraction of the query passage."""
        queries = self.index.queries
        lcs_lengths = common_subsequence_lengths(
            _build_word_matrix(queries, query_idx, margin=0, padding=0),
            _build_word_matrix(
                passages, passage_idx, margin=HALF_PASSAGE_WORDS, padding=1
            ),
        )
        return lcs_lengths, lcs_lengths / (
            queries.ends[query_idx] - queries.starts[query_idx]
        )

    def _has_answer(self, passages: Passages, passage_idx: int, item_idx: int) -> bool:
        """Check for the answer in the passage, extended by the item's length plus half a passage."""
        doc_start, doc_end = passages.bounds[passages.rows[passage_idx] :][:2]
        margin = self.item_words[item_idx] + HALF_PASSAGE_WORDS
        start = passages.starts[passage_idx] - margin
        stop = passages.ends[passage_idx] + margin
        return (
            self.answers[item_idx]
            in passages.hashes[max(start, doc_start) : min(stop, doc_end)].tobytes()
        )


class _NgramIndex:
    """An inverted index from word n-gram hashes to the query passages that contain them."""

    def __init__(self, hashes: np.ndarray, query_idx: np.ndarray) -> None:
        order = np.lexsort((query_idx, hashes))
        order = order[equal_run_offsets(hashes[order], query_idx[order])[:-1]]
        self.runs = hashes[order]
        self.holders = query_idx[order]
        # Prefilter on the leading hash bits to skip the binary search for nearly all corpus n-grams.
        self.may_be_run = np.zeros(2**_FILTER_BITS, bool)
        self.may_be_run[hashes >> (64 - _FILTER_BITS)] = True

    def matches(
        self, hashes: np.ndarray, passage_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Return batches of distinct (passage, query passage) index pairs that share an n-gram."""
        is_candidate = self.may_be_run[hashes >> (64 - _FILTER_BITS)]
        starts, ends = (
            np.searchsorted(self.runs, hashes[is_candidate], side)
            for side in ("left", "right")
        )
        matched_idx = np.repeat(passage_idx[is_candidate], ends - starts)
        return iter_pair_batches(
            np.unique(
                matched_idx << 32 | self.holders[concat_ranges(starts, ends - starts)]
            )
        )


def _hash_ngrams(passages: Passages, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's hash and the index of the last passage containing its first word."""
    next_starts = np.append(passages.starts[1:], len(passages.hashes))
    ends = np.minimum(next_starts, passages.bounds[passages.rows + 1] - ngram_size + 1)
    counts = np.maximum(ends - passages.starts, 0)
    return rolling_hashes(passages.hashes, ngram_size)[
        concat_ranges(passages.starts, counts)
    ], parent_indices(counts)


def _build_word_matrix(
    passages: Passages, passage_idx: np.ndarray, margin: int, padding: int
) -> np.ndarray:
    """Return the word hashes of each selected passage, with ``margin`` extra words on each side.

    Positions outside the passage's source text are filled with ``padding``.
    """
    positions = passages.starts[passage_idx, None] + np.arange(
        -margin, PASSAGE_WORDS + margin
    )
    text_idx = passages.rows[passage_idx, None]
    in_bounds = (positions >= passages.bounds[text_idx]) & (
        positions < passages.bounds[text_idx + 1]
    )
    return np.where(
        in_bounds,
        passages.hashes.take(positions, mode="clip").astype(np.uint32),
        padding,
    )
