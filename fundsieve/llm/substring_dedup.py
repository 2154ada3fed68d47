"""Substring deduplication, using a count-min sketch to prefilter the exact comparison.

The corpus is split into partitions of a few megabytes. The first pass counts each partition's word
windows in a sketch and merges the sketches. The second pass looks up each window's estimated count
in the merged sketch. The sketch never underestimates, so no duplicate is missed, and most unique
windows are filtered out. Only the remaining candidates are grouped, by a 128-bit hash, to find
every occurrence after the first.

Each partition shuffles only its first occurrence of a window. This bounds skew: a group has at most
one row per partition, however frequent the passage is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    when,
)

from fundsieve.llm.arrays import (
    Words,
    to_binary_array,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    equal_run_offsets,
    rolling_hashes,
)
from fundsieve.llm.count_min import COUNTERS_SCHEMA, CountMinSketch
from fundsieve.llm.frames import (
    annotate,
    hint_shuffle_hash,
    select_keyed_texts,
    store,
    text_or_empty,
)

WINDOW_WORDS = 20
PARTITION_BYTES = 8 * 1024 * 1024

# Hash texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 256 * 1024

_DOCUMENT_KEYS = ["doc_id", "doc_key"]
_CANDIDATE_SCHEMA = (
    "doc_id long, doc_key long, later array<int>,"
    " undecided array<struct<start: int, high: long, low: long>>"
)
_DEDUPED_TEXT_SCHEMA = "text string, n_words long, n_removed long"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by position in the document. Duplicates are
    detected on the original input, before any removal. Each word is removed along with its trailing
    whitespace, and the rest of the text is unchanged.

    Adds ``n_words`` and ``n_removed``. A null text stays null and has no words. Documents with a
    null id are excluded from the comparison, and duplicate rows count as one document. A task holds
    about ``part_bytes`` of text in memory at a time, though longer texts are never split. This
    setting does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs).filter(isnotnull("doc_id"))
    duplicates = store(
        _find_duplicate_windows(
            store(find_candidate_windows(texts, window, part_bytes))
        )
    )

    @arrow_udf(_DEDUPED_TEXT_SCHEMA)
    def deduplicate_text(text: pa.Array, starts: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch([text, starts], ["text", "starts"])], _CHUNK_BYTES
        )
        return pa.concat_arrays([_remove_windows(chunk, window) for chunk in chunks])

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        result = deduplicate_text(text_or_empty(), annotation["starts"])
        return {
            "text": when(isnotnull("text"), result["text"]),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
        }

    return annotate(docs, duplicates, build_output_columns)


def find_candidate_windows(
    texts: DataFrame, window: int, part_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Return documents containing windows whose count in the merged sketch is at least two.

    ``later`` holds the start positions of windows already seen in the same partition. The remaining
    candidates are listed in ``undecided`` with their 128-bit hashes.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    # Two counters per byte of prose give a false positive rate of about 1 in 200 unique windows.
    sketch = CountMinSketch.with_counters(
        per_row=2 * total_bytes, min_slices=parallelism
    )
    partitions = _assign_partitions(
        texts, max(-(-total_bytes // part_bytes), parallelism)
    ).groupBy("part")

    def count_windows(partition: pa.Table) -> pa.Table:
        _, (hashes,) = _hash_windows(partition, window, seeds=1)
        return sketch.fill(partition["part"][0].as_py(), hashes)

    def select_candidates(partition: pa.Table, counters: pa.Table) -> pa.Table:
        return _find_partition_candidates(partition, counters, sketch, window)

    merged_counters = store(
        sketch.merge(partitions.applyInArrow(count_windows, COUNTERS_SCHEMA))
    )
    return partitions.cogroup(merged_counters.groupBy("part")).applyInArrow(
        select_candidates, _CANDIDATE_SCHEMA
    )


def _assign_partitions(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each distinct non-empty document a ``part``, stable across passes and task retries."""
    partitioned = texts.filter("text <> ''").withColumn(
        "part", pmod("doc_key", lit(num_partitions))
    )
    return partitioned.repartition("part").dropDuplicates(["part", *_DOCUMENT_KEYS])


def _hash_windows(
    partition: pa.Table, window: int, seeds: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the window count of each text and ``seeds`` independent hashes of every window."""
    chunk_results = []
    for chunk in iter_chunks(partition.to_batches(), _CHUNK_BYTES):
        words = Words(chunk["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.bounds[:-1], window_counts)
        hashes_by_seed = (
            rolling_hashes(words.hashes(seed), window)[window_starts]
            for seed in range(seeds)
        )
        chunk_results.append((window_counts, *hashes_by_seed))
    window_counts, *hashes = map(np.concatenate, zip(*chunk_results))
    return window_counts, hashes


def _find_partition_candidates(
    partition: pa.Table, counters: pa.Table, sketch: CountMinSketch, window: int
) -> pa.Table:
    partition = partition.sort_by([(name, "ascending") for name in _DOCUMENT_KEYS])
    window_counts, hashes = _hash_windows(partition, window, seeds=2)
    candidates = np.flatnonzero(sketch.estimate(hashes[0], counters) >= 2)
    high, low = (hash_half[candidates].view(np.int64) for hash_half in hashes)

    # The sort is stable, so each run of equal hashes begins with the earliest window.
    order = np.lexsort((low, high))
    is_first = np.zeros(len(candidates), bool)
    is_first[order[equal_run_offsets(high[order], low[order])[:-1]]] = True
    offsets = lengths_to_offsets(window_counts)
    rows = np.searchsorted(offsets, candidates, side="right") - 1
    starts = (candidates - offsets[rows]).astype(np.int32)

    def group_by_document(values: pa.Array, mask: np.ndarray) -> pa.Array:
        return to_list_array(
            lengths_to_offsets(np.bincount(rows[mask], minlength=len(partition))),
            values.filter(mask),
        )

    windows = pa.StructArray.from_arrays([starts, high, low], ["start", "high", "low"])
    return (
        partition.select(_DOCUMENT_KEYS)
        .append_column("later", group_by_document(pa.array(starts), ~is_first))
        .append_column("undecided", group_by_document(windows, is_first))
        .take(np.unique(rows))
    )


def _find_duplicate_windows(candidates: DataFrame) -> DataFrame:
    """Return, per document, the ``starts`` of candidate windows that have an earlier occurrence."""
    occurrence_number = row_number().over(
        Window.partitionBy("high", "low").orderBy(*_DOCUMENT_KEYS)
    )
    cross_partition_duplicates = (
        candidates.select(*_DOCUMENT_KEYS, inline("undecided"))
        .withColumn("copy_number", occurrence_number)
        .filter("copy_number > 1")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list("start").alias("across"))
    )
    starts = concat("later", coalesce("across", array().cast("array<int>")))
    joined = candidates.join(
        hint_shuffle_hash(cross_partition_duplicates), _DOCUMENT_KEYS, "left"
    )
    return joined.select(*_DOCUMENT_KEYS, starts.alias("starts")).filter(
        size("starts") > 0
    )


def _locate_windows(
    chunk: pa.RecordBatch, words: Words, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start of each window in ``starts`` that fits in its row's text."""
    rows = parent_indices(chunk["starts"].value_lengths().fill_null(0).to_numpy())
    starts = chunk["starts"].flatten().to_numpy()
    in_bounds = starts + window <= words.counts[rows]
    return rows[in_bounds], starts[in_bounds]


def _remove_windows(chunk: pa.RecordBatch, window: int) -> pa.Array:
    words = Words(chunk["text"])
    rows, starts = _locate_windows(chunk, words, window)
    windows_started = np.cumsum(
        np.bincount(words.bounds[rows] + starts, minlength=len(words.starts))
    )
    windows_ended = np.concatenate([np.zeros(window, np.int64), windows_started])[
        : len(windows_started)
    ]
    removed_words = np.flatnonzero(windows_started > windows_ended)

    word_rows = np.searchsorted(words.bounds, removed_words, side="right") - 1
    total_bytes = words.text_offsets[-1]
    span_ends = np.minimum(
        np.append(words.starts, total_bytes)[removed_words + 1],
        words.text_offsets[word_rows + 1],
    )
    span_lengths = span_ends - words.starts[removed_words]
    keep_mask = np.ones(total_bytes, bool)
    keep_mask[concat_ranges(words.starts[removed_words], span_lengths)] = False

    n_removed = np.bincount(word_rows, minlength=len(chunk))
    offsets = (
        words.text_offsets
        - lengths_to_offsets(span_lengths)[lengths_to_offsets(n_removed)]
    )
    texts = to_binary_array(offsets, words.data[:total_bytes][keep_mask]).view(
        pa.string()
    )
    columns = {"text": texts, "n_words": words.counts, "n_removed": n_removed}
    return pa.record_batch(columns).to_struct_array()
