"""Split texts into fragments at boundaries that no frequent phrase can span.

A phrase occurs no more often than any of its bigrams. Texts can therefore be split at rare bigrams
without changing the count of any frequent phrase, and the resulting fragments are short and highly
repetitive.

The larger the corpus, the more bigrams are frequent, and by chance they form long sequences that
never repeat. These sequences are split again at the middle word of every rare trigram.

Tasks look up frequent bigrams and trigrams in Bloom filters of bounded size. A false positive only
skips a split, so saturated filters slow down counting but do not affect the results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, pmod

from fundsieve.llm.arrays import (
    Words,
    to_binary_array,
    iter_chunks,
    parent_indices,
    rolling_hashes,
)
from fundsieve.llm.frames import store
from fundsieve.llm.packets import Batches
from fundsieve.plans.scratch import materialize_and_count

WORD_SEPARATOR_PATTERN = r"[\x20\x09]+"

# Bytes that end a text segment, and bytes that separate words within a segment.
_STOPS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_IS_STOP = np.array([byte in _STOPS for byte in range(256)])
_IN_WORD = np.array([byte not in _STOPS + _SPACES for byte in range(256)])

# Each n-gram sets three bits in one 64-bit cell of its Bloom filter, which is capped at 16 MB.
_BIT_SHIFTS = (40, 46, 52)
_HASHES_PER_CELL = 4
_MAX_CELLS = 2**21

# A filter is saturated once more than half of its bits are set.
_SATURATION_BITS = 32
_MATCH_ALL_FILTER = ~np.zeros(1, np.uint64)


def split_at_rare_bigrams(texts: DataFrame, min_count: int) -> DataFrame:
    """Split ``text`` and return the ``count`` of each lowercased ``fragment`` per ``lang``.

    If a phrase occurs at least ``min_count`` times, each occurrence is in exactly one fragment. The
    middle word of a rare trigram ends one fragment and starts the next, which preserves both
    bigrams. It is also emitted on its own with a count of -1 to avoid double counting. Words in a
    fragment are separated by :data:`WORD_SEPARATOR_PATTERN`.
    """
    sc = texts.sparkSession.sparkContext
    bigram_filter = sc.broadcast(_build_bigram_filter(texts, min_count))
    trigram_filter = sc.broadcast(
        _build_trigram_filter(texts, min_count, bigram_filter)
    )

    def split_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words, bigrams, is_joined = _hash_bigrams(chunk["text"])
            if len(words.starts):
                is_joined &= _might_contain(bigram_filter.value, bigrams)
                middle_indices, trigrams = _hash_trigrams(bigrams, is_joined)
                overlap_indices = middle_indices[
                    ~_might_contain(trigram_filter.value, trigrams)
                ]
                yield from _count_fragments(chunk, words, is_joined, overlap_indices)

    fragments = texts.mapInArrow(
        split_batches, "lang string, fragment string, count long"
    )
    return fragments.groupBy("lang", "fragment").agg(F.sum("count").alias("count"))


def _build_bigram_filter(texts: DataFrame, min_count: int) -> np.ndarray:
    def extract_bigram_hashes(text: pa.Array) -> np.ndarray:
        _, bigrams, is_joined = _hash_bigrams(text)
        return bigrams[is_joined]

    return _build_frequency_filter(texts, min_count, extract_bigram_hashes)


def _build_trigram_filter(
    texts: DataFrame, min_count: int, bigram_filter: Broadcast
) -> np.ndarray:
    """Build a Bloom filter of frequent trigrams, counting only those with two frequent bigrams.

    Return a match-all filter if the bigram filter is saturated. The trigram filter would then
    saturate too, and produce too few splits to justify the cost of counting.
    """
    if np.bitwise_count(bigram_filter.value).mean() > _SATURATION_BITS:
        return _MATCH_ALL_FILTER

    def extract_trigram_hashes(text: pa.Array) -> np.ndarray:
        _, bigrams, is_joined = _hash_bigrams(text)
        return _hash_trigrams(
            bigrams, is_joined & _might_contain(bigram_filter.value, bigrams)
        )[1]

    return _build_frequency_filter(texts, min_count, extract_trigram_hashes)


def _build_frequency_filter(
    texts: DataFrame, min_count: int, extract_hashes: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return the cells of a Bloom filter of hashes that occur at least ``min_count`` times."""

    def count_hashes(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            counted = np.unique(
                extract_hashes(chunk["text"]).view(np.int64), return_counts=True
            )
            yield pa.record_batch(list(counted), ["hash", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_hashes, "hash long, count long"
    )
    totals = partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    frequent, num_hashes = materialize_and_count(
        store, totals.filter(col("count") >= min_count).select("hash")
    )

    cells = np.zeros(
        min(2 ** (num_hashes // _HASHES_PER_CELL).bit_length(), _MAX_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
    )
    cell_index = pmod("hash", lit(len(cells)))
    indices, masks = (
        frequent.groupBy(cell_index).agg(bit_or(expr(mask_sql))).toArrow().columns
    )
    cells[indices.to_numpy()] = masks.to_numpy()
    return cells.view(np.uint64)


def _might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = cells[hashes & (len(cells) - 1)]
    return np.logical_and.reduce(
        [masks >> (hashes >> shift & 63) & 1 for shift in _BIT_SHIFTS]
    )


def _hash_bigrams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their bigram hashes, and a mask of bigrams that lie within one segment."""
    words = Words(pc.ascii_lower(texts), _IN_WORD)
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[words.bounds] = True
    is_segment_start[
        np.searchsorted(words.starts, np.flatnonzero(_IS_STOP[words.data]))
    ] = True
    return words, rolling_hashes(words.hashes(), 2), ~is_segment_start[1:-1]


def _hash_trigrams(
    bigrams: np.ndarray, is_joined: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the middle word index and hash of each trigram with both bigrams in ``is_joined``."""
    start_indices = np.flatnonzero(is_joined[:-1] & is_joined[1:])
    return start_indices + 1, rolling_hashes(bigrams, 2)[start_indices]


def _count_fragments(
    chunk: pa.RecordBatch,
    words: Words,
    is_joined: np.ndarray,
    overlap_indices: np.ndarray,
) -> list[pa.RecordBatch]:
    """Count the chunk's runs of joined words, split so that they overlap at ``overlap_indices``."""
    row_indices = parent_indices(words.counts)

    def build_fragments(
        first_words: np.ndarray, last_words: np.ndarray, count: int
    ) -> pa.Table:
        spans = np.column_stack([words.starts[first_words], words.ends[last_words]])
        with_gaps = to_binary_array(np.append(spans, len(words.data)), words.data).view(
            pa.string()
        )
        return pa.table(
            {
                "lang": chunk["lang"].take(row_indices[first_words]),
                "fragment": with_gaps.take(np.arange(0, len(with_gaps), 2)),
                "count": np.full(len(first_words), count, np.int8),
            }
        )

    is_start = np.append(True, ~is_joined)
    is_end = np.append(~is_joined, True)
    is_start[overlap_indices] = is_end[overlap_indices] = True
    first_words = np.flatnonzero(is_start)
    last_words = np.flatnonzero(is_end)
    # Only adjacent fragments overlap, so the even and odd ones can each be sliced in a single pass.
    tables = (build_fragments(first_words[i::2], last_words[i::2], 1) for i in (0, 1))
    combined = pa.concat_tables(
        [*tables, build_fragments(overlap_indices, overlap_indices, -1)]
    )
    counts = combined.group_by(["lang", "fragment"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return counts.rename_columns({"count_sum": "count"}).to_batches()
