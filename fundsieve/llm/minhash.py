"""Shingle sets and their MinHash LSH bucket keys, using tensored banding.

Standard banding computes separate hashes for every table. Here each document gets a few short
collections of hashes, and each pair of collections forms a table's key (Andoni and Indyk, 2006).
The number of hashes therefore grows roughly with the square root of the number of tables.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, explode, expr, xxhash64

from fundsieve.llm.arrays import (
    Words,
    iter_chunks,
    to_list_array,
    mix64,
    lengths_to_offsets,
    equal_run_offsets,
    rolling_hashes,
)
from fundsieve.llm.packets import Batches

_SIGNATURE_SCHEMA = (
    "doc_id long, doc_key long, n_shingles long, set_key string, halves array<long>"
)


class LshBanding(NamedTuple):
    """``repetitions`` independent groups of ``collections``, each of ``hashes`` MinHash values.

    The defaults build 108 tables with six-hash keys from 81 hashes; standard banding needs 648.
    Their false negative rate is four per million at similarity 0.8, and lower above that.
    """

    hashes: int = 3
    collections: int = 9
    repetitions: int = 3

    def tables(self) -> list[tuple[int, int]]:
        """Return the pair of collection indices that forms each table's key."""
        group_starts = range(0, self.collections * self.repetitions, self.collections)
        groups = (range(start, start + self.collections) for start in group_starts)
        return [pair for group in groups for pair in combinations(group, 2)]

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        p_match = similarity**self.hashes
        n = self.collections
        return (
            (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)
        ) ** self.repetitions


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text with fewer words yields a single shingle, and a text with no words yields an empty set.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width)
    shingle_sets = []
    for start, size in zip(words.bounds.tolist(), words.counts.tolist()):
        if size < width:
            shingle_sets.append(rolling_hashes(hashes[start : start + size], size))
        else:
            sorted_shingles = np.sort(shingles[start : start + size - width + 1])
            shingle_sets.append(
                sorted_shingles[equal_run_offsets(sorted_shingles)[:-1]]
            )
    return shingle_sets


def compute_signatures(texts: DataFrame, width: int, banding: LshBanding) -> DataFrame:
    """Compute ``n_shingles``, the shingle set hash ``set_key`` and ``halves`` for each text.

    Each entry of ``halves`` hashes one collection and forms half of a table key. Texts with no
    words are dropped.
    """
    n_halves = banding.collections * banding.repetitions
    multipliers = mix64(np.arange(n_halves * banding.hashes, dtype=np.uint64)) | 1

    def compute_batch_signatures(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, 512 * 1024):
            shingle_sets = compute_shingle_sets(chunk["text"], width)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            shingles, rows = np.concatenate(shingle_sets), np.flatnonzero(sizes)
            starts = lengths_to_offsets(sizes)[rows]
            halves = np.zeros((n_halves, len(rows)), np.uint64)
            for group in multipliers.reshape(banding.hashes, n_halves):
                min_hashes = [
                    np.minimum.reduceat(shingles * multiplier, starts)
                    for multiplier in group
                ]
                halves = mix64(halves ^ np.array(min_hashes))
            offsets = np.arange(len(rows) + 1) * n_halves
            set_keys = [xxhash.xxh3_128_hexdigest(shingle_sets[row]) for row in rows]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "doc_key": chunk["doc_key"].take(rows),
                    "n_shingles": sizes[rows],
                    "set_key": pa.array(set_keys, pa.string()),
                    "halves": to_list_array(offsets, halves.T.ravel().view(np.int64)),
                }
            )

    return texts.mapInArrow(compute_batch_signatures, _SIGNATURE_SCHEMA)


def assign_lsh_buckets(signatures: DataFrame, banding: LshBanding) -> DataFrame:
    """Return one (``bucket``, ``doc_id``) row per document and LSH table."""
    table, halves = col("table"), col("halves")
    bucket = xxhash64(table[0], table[1], halves[table[0]], halves[table[1]])
    exploded = signatures.withColumn("table", explode(_table_collection_pairs(banding)))
    return exploded.select(bucket.alias("bucket"), "doc_id")


def share_a_bucket(halves: Column, other_halves: Column, banding: LshBanding) -> Column:
    """Return whether two signatures have the same key in at least one LSH table."""

    def halves_match(collection: Column) -> Column:
        return halves[collection] == other_halves[collection]

    return exists(
        _table_collection_pairs(banding),
        lambda table: halves_match(table[0]) & halves_match(table[1]),
    )


def _table_collection_pairs(banding: LshBanding) -> Column:
    return expr(f"array({', '.join(f'array{pair}' for pair in banding.tables())})")
