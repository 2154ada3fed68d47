"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman (1998). Counts are sharded by the trigram's middle word, which
co-locates each trigram with its context totals and its backoff bigram, so scoring takes a single
join of the corpus trigrams to the shards. To limit skew, a frequent middle word is salted by the
first word across several shards. Unigram counts are stored in the vocabulary shards and are
fetched together with the word ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char, col, concat, exp, lit

from fundsieve.llm.arrays import (
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    ranks,
    equal_run_offsets,
)
from fundsieve.llm.frames import (
    select_keyed_texts,
    eager_shuffle_cleanup,
    small_arrow_batches,
    store,
)
from fundsieve.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    ColumnArrays,
    partition_into_packets,
    for_each_shard,
    pack,
    to_packet_batch,
    make_shard_mapper,
    sum_vectors,
    unpack,
    iter_unpack,
)
from fundsieve.llm.vocabulary import (
    FIRST_WORD_ID,
    START,
    Vocabulary,
    build_vocabulary,
    encode,
    get_shard_ids,
    spelling_cost,
)
from fundsieve.plans.scratch import temporary_table

WORDS_PER_SHARD = 2_000_000

# Words are bucketed into this many groups for shard assignment. Counts are still kept per word.
_NUM_GROUPS = 2**16
_LOOKUPS_PER_TASK = 4 * WORDS_PER_SHARD

# Fixed-point units per nat. Losses are summed as integers so the result is order-independent.
_FIXED_POINT_SCALE = 2**16

# Hashing allocates several arrays the size of its input, so tables are hashed in batches.
_HASH_BATCH_SIZE = 2**16

# Packet types in the scoring join.
_TRIGRAMS, _BIGRAMS, _LOOKUPS = range(3)


class Sharding:
    """Assigns n-grams to shards. A middle-word group covers ``span`` shards from its ``home``."""

    def __init__(self, word_counts: np.ndarray, words_per_shard: int) -> None:
        self.count = max(math.ceil(word_counts.sum() / words_per_shard), 1)
        boundaries = (
            lengths_to_offsets(word_counts) * self.count / max(word_counts.sum(), 1)
        )
        self.span = np.maximum(np.rint(np.diff(boundaries)), 1).astype(np.int64)
        centred_starts = np.rint(
            (boundaries[:-1] + boundaries[1:] - self.span) / 2
        ).astype(np.int64)
        self.home = np.clip(centred_starts, 0, self.count - self.span)

    def of_contexts(self, middle: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Return the shard id for each two-word trigram context."""
        group = middle % _NUM_GROUPS
        return self.home[group] + first % self.span[group]

    def homes(self) -> np.ndarray:
        """Return the distinct pairs of a home shard and a shard that needs its bigrams."""
        pairs = np.column_stack(
            [np.repeat(self.home, self.span), concat_ranges(self.home, self.span)]
        )
        return np.unique(pairs, axis=0)


class NgramLevel:
    """The n-grams of one order, built from sorted context, predicted word and count columns."""

    def __init__(self, table: ColumnArrays, discounts: np.ndarray) -> None:
        *context, words, counts = table
        discounted_probs, self.left_over = self._shares(context, counts, discounts)
        self.own = _HashLookup([*context, words], discounted_probs, 0.0)

    @staticmethod
    def _shares(
        context: ColumnArrays, counts: np.ndarray, discounts: np.ndarray
    ) -> tuple[np.ndarray, _HashLookup]:
        """Return each n-gram's discounted probability and each context's backoff weight."""
        offsets = equal_run_offsets(*context)
        totals = np.add.reduceat(counts, offsets[:-1], dtype=np.int64)
        applied_discounts = discounts[np.minimum(counts, 3)]
        backoff_weights = np.add.reduceat(applied_discounts, offsets[:-1]) / totals
        discounted_probs = np.subtract(counts, applied_discounts, out=applied_discounts)
        discounted_probs /= np.repeat(totals, np.diff(offsets))
        contexts = [column[offsets[:-1]] for column in context]
        del offsets, totals
        # An unseen context backs off entirely to the lower order.
        return discounted_probs, _HashLookup(contexts, backoff_weights, 1.0)

    def interpolate(self, ngrams: ColumnArrays, lower_probs: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the lower order."""
        return self.own.get(ngrams) + self.left_over.get(ngrams[:-1]) * lower_probs


class _HashLookup:
    """Maps rows of ids to values. Like words, rows are identified by a 64-bit hash."""

    def __init__(self, rows: ColumnArrays, values: np.ndarray, default: float) -> None:
        self.keys = np.empty(len(values), np.uint64)
        self.values = np.full(len(values) + 1, default)
        for start in range(0, len(values), _HASH_BATCH_SIZE):
            batch_slice = slice(start, start + _HASH_BATCH_SIZE)
            self.keys[batch_slice] = self._hashed([ids[batch_slice] for ids in rows])
        values.take(np.argsort(self.keys), out=self.values[:-1], mode="clip")
        self.keys.sort()

    def get(self, rows: ColumnArrays) -> np.ndarray:
        # Sorting and deduplicating the keys first makes the lookup much faster.
        keys, inverse = np.unique(self._hashed(rows), return_inverse=True)
        return self.values[find_in_sorted(self.keys, keys)][inverse]

    @staticmethod
    def _hashed(rows: ColumnArrays) -> np.ndarray:
        return reduce(
            lambda acc, ids: mix64(acc) + ids, (ids.astype(np.uint64) for ids in rows)
        )


class SmoothingParams(NamedTuple):
    """Smoothing parameters shared by all shards. Their size is independent of the corpus."""

    vocabulary_size: int
    class_predecessors: np.ndarray
    all_predecessors: int
    unigram_left_over: float
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    def unigrams(self, ids: np.ndarray, continuation_counts: np.ndarray) -> np.ndarray:
        """Return each id's unigram probability. ``continuation_counts`` applies to words only."""
        class_counts = self.class_predecessors.take(ids, mode="clip")
        counts = np.where(ids < FIRST_WORD_ID, class_counts, continuation_counts)
        discounted = counts - self.unigram_discounts[np.minimum(counts, 3)]
        return (
            discounted / max(self.all_predecessors, 1)
            + self.unigram_left_over / self.vocabulary_size
        )


class TrigramModel(NamedTuple):
    """A trained model. ``trigrams`` and ``bigrams`` hold one packet of counts per shard.

    Unigram counts are stored as the ``vocabulary`` weights.
    """

    vocabulary: Vocabulary
    smoothing: SmoothingParams
    sharding: Sharding
    trigrams: DataFrame
    bigrams: DataFrame


def train(docs: DataFrame, words_per_shard: int = WORDS_PER_SHARD) -> TrigramModel:
    """Train a trigram model. ``docs`` is scanned twice and should be materialised first."""
    with small_arrow_batches(docs.sparkSession):
        return _train_model(docs, words_per_shard)


def _train_model(docs: DataFrame, words_per_shard: int) -> TrigramModel:
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).select("doc_key", "text")
    vocabulary = build_vocabulary(texts.select("text"), words_per_shard)
    word_shards = vocabulary.shards

    def count_words(batches: Batches, counts: np.ndarray) -> None:
        for _, (_, _, ids, _) in _blocks(batches):
            counts += np.bincount(ids % _NUM_GROUPS, minlength=_NUM_GROUPS)

    def count_trigrams(batches: Batches) -> Batches:
        for _, (_, lengths, ids, _) in _blocks(batches):
            table = _count_ngrams(*_trigram_contexts(ids, lengths), ids)
            yield _partition_counts(sharding.of_contexts(*table[:2]), table)

    # Lower orders use continuation counts: the number of distinct words preceding the n-gram.
    def count_bigrams(batches: Batches) -> Batches:
        for middle, _, last, _ in _iter_count_tables(batches):
            table = _count_ngrams(middle, last)
            yield _partition_counts(sharding.home[table[0] % _NUM_GROUPS], table)

    def count_unigrams(batches: Batches) -> Batches:
        for _, last, _ in _iter_count_tables(batches):
            table = np.unique(last, return_counts=True)
            yield _partition_counts(get_shard_ids(table[0], word_shards), table)

    # Layout of stats: a count-of-counts histogram per order (bins 0 to 4, and 5+), followed by
    # the unigram count of each class and the total unigram count of all words.
    def accumulate_count_stats(batches: Batches, stats: np.ndarray) -> None:
        for *ngrams, counts in _iter_count_tables(batches):
            np.add.at(stats, 6 * (len(ngrams) - 1) + np.minimum(counts, 5), 1)
            if len(ngrams) == 1:
                np.add.at(stats[3 * 6 :], np.minimum(ngrams[0], FIRST_WORD_ID), counts)

    with eager_shuffle_cleanup(spark), temporary_table(
        spark, encode(vocabulary, texts)
    ) as blocks:
        sharding = Sharding(
            sum_vectors(blocks, _NUM_GROUPS, count_words), words_per_shard
        )
        trigrams = _sum_counts_by_shard(
            blocks.mapInArrow(count_trigrams, PACKET_SCHEMA)
        )
    bigrams = _sum_counts_by_shard(trigrams.mapInArrow(count_bigrams, PACKET_SCHEMA))
    unigrams = _sum_counts_by_shard(bigrams.mapInArrow(count_unigrams, PACKET_SCHEMA))

    levels = unigrams.union(bigrams).union(trigrams)
    stats = sum_vectors(levels, 3 * 6 + FIRST_WORD_ID + 1, accumulate_count_stats)
    histograms = stats[: 3 * 6].reshape(3, 6)
    continuation_counts = stats[3 * 6 :]
    discounts_by_order = [*map(discounts, histograms)]
    total = int(continuation_counts.sum())
    backoff_weight = (
        histograms[0] @ discounts_by_order[0].take(range(6), mode="clip") / total
        if total
        else 1.0
    )
    smoothing = SmoothingParams(
        vocabulary.size,
        continuation_counts[:-1],
        total,
        backoff_weight,
        *discounts_by_order,
    )
    return TrigramModel(
        vocabulary.weighted(unigrams), smoothing, sharding, trigrams, bigrams
    )


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from a count-of-counts histogram.

    Falls back to half the count if the data is too sparse for a valid estimate.
    """
    n = count_of_counts[1:5].astype(float)
    counts = np.arange(1, 4)
    if n.all():
        estimate = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.arange(4) / 2


def perplexities(model: TrigramModel, docs: DataFrame) -> DataFrame:
    """Return ``doc_key``, ``n_words`` and per-word ``perplexity`` for each document with words.

    Each block of documents shuffles its trigrams to their shards, which return partial losses. To
    reduce shuffle size, documents are identified by row index within the block instead of by key.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).select("doc_key", "text")
    encoded = encode(model.vocabulary, texts)
    with eager_shuffle_cleanup(spark), small_arrow_batches(spark), temporary_table(
        spark, encoded
    ) as blocks:
        return store(_block_perplexities(model, blocks))


def _block_perplexities(model: TrigramModel, blocks: DataFrame) -> DataFrame:
    sharding = model.sharding
    n_replicas = _count_shard_replicas(sharding, blocks)
    replica_offsets = lengths_to_offsets(n_replicas)[:-1]

    def build_lookups(batches: Batches) -> Batches:
        for block_id, (doc_keys, lengths, ids, continuation_counts) in _blocks(batches):
            (middle, first), rows = _trigram_contexts(ids, lengths), parent_indices(
                lengths
            )
            shards, distinct_ids = sharding.of_contexts(middle, first), _distinct(ids)

            def build_packet(indices: np.ndarray) -> bytes:
                # Only the packet with the block's first trigram carries the document metadata.
                doc_metadata = (doc_keys, lengths) if indices[0] == 0 else ()
                ngrams = (middle[indices], first[indices], ids[indices])
                row_deltas = np.diff(rows[indices], prepend=0)
                counts = continuation_counts[
                    find_in_sorted(distinct_ids, _distinct(ids[indices]))
                ]
                return pack(
                    np.array([block_id]), *ngrams, counts, row_deltas, *doc_metadata
                )

            yield partition_into_packets(
                replica_offsets[shards]
                + sum(divmod(block_id, 2**32)) % n_replicas[shards],
                build_packet,
            )

    def replicate_counts(
        counts: DataFrame, routes: np.ndarray, packet_type: int
    ) -> DataFrame:
        sources, shards = routes.T
        targets = concat_ranges(replica_offsets[shards], n_replicas[shards])
        routing_table = pa.table(
            {"shard": np.repeat(sources, n_replicas[shards]), "copy": targets}
        )
        replicated = counts.join(
            blocks.sparkSession.createDataFrame(routing_table), "shard"
        )
        return replicated.select(
            col("copy").alias("shard"), "packet", lit(packet_type).alias("holds")
        )

    identity_routes = np.repeat(np.arange(sharding.count), 2).reshape(-1, 2)
    lookups = blocks.mapInArrow(build_lookups, PACKET_SCHEMA)
    packets = (
        replicate_counts(model.trigrams, identity_routes, _TRIGRAMS)
        .union(replicate_counts(model.bigrams, sharding.homes(), _BIGRAMS))
        .union(lookups.withColumn("holds", lit(_LOOKUPS)))
        .withColumn("packet", concat(char("holds").cast("binary"), "packet"))
    )
    # Give each shard replica its own task; hash partitioning would put several in one partition.
    partitioned = packets.repartitionById(
        int(n_replicas.sum()), col("shard").cast("int")
    )
    score = make_shard_mapper(partial(_score_shard, model.smoothing))
    losses = partitioned.sortWithinPartitions("shard", "holds").mapInArrow(
        score, PACKET_SCHEMA
    )
    totals = for_each_shard(
        losses, _sum_partial_losses, "doc_key long, n_words long, loss long"
    ).distinct()
    perplexity = exp(col("loss") / col("n_words") / _FIXED_POINT_SCALE)
    return totals.select("doc_key", "n_words", perplexity.alias("perplexity"))


def _count_shard_replicas(sharding: Sharding, blocks: DataFrame) -> np.ndarray:
    """Return the number of replicas, one per task, that each shard needs for its lookup load."""

    def count_lookups(batches: Batches, counts: np.ndarray) -> None:
        for _, (_, lengths, ids, _) in _blocks(batches):
            np.add.at(counts, sharding.of_contexts(*_trigram_contexts(ids, lengths)), 1)

    load = sum_vectors(blocks, sharding.count, count_lookups) + 1
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    lookups_per_task = min(_LOOKUPS_PER_TASK, load.sum() / parallelism)
    return np.maximum(np.rint(load / lookups_per_task), 1).astype(np.int64)


def _score_shard(
    smoothing: SmoothingParams, _: int, packets: Iterator[bytes]
) -> Batches:
    """Yield a shard's partial loss per document. Count packets must precede lookup packets."""
    count_packets = {_TRIGRAMS: [], _BIGRAMS: []}
    levels = None
    for packet in packets:
        if packet[0] != _LOOKUPS:
            count_packets[packet[0]].append(packet[1:])
            continue
        bigrams, trigrams = levels = levels or (
            NgramLevel(
                _load_ngram_table(count_packets.pop(_BIGRAMS), 2),
                smoothing.bigram_discounts,
            ),
            NgramLevel(
                _load_ngram_table(count_packets.pop(_TRIGRAMS), 3),
                smoothing.trigram_discounts,
            ),
        )
        (
            block_id,
            middle,
            first,
            last,
            continuation_counts,
            row_deltas,
            *doc_metadata,
        ) = unpack(packet[1:])
        distinct_ids, inverse = np.unique(last, return_inverse=True)
        probs = bigrams.interpolate(
            [middle, last],
            smoothing.unigrams(distinct_ids, continuation_counts)[inverse],
        )
        probs = trigrams.interpolate([middle, first, last], probs)
        nats = spelling_cost(last, smoothing.vocabulary_size) - np.log(probs)
        doc_starts = equal_run_offsets(np.cumsum(row_deltas))[:-1]
        losses = np.add.reduceat(
            np.rint(nats * _FIXED_POINT_SCALE).astype(np.int64), doc_starts
        )
        yield to_packet_batch(
            block_id, [pack(row_deltas[doc_starts], losses, *doc_metadata)]
        )


def _sum_partial_losses(_: int, packets: Iterator[bytes]) -> Batches:
    """Sum the partial losses from all shards for each document in one block."""
    shard_results = [unpack(packet) for packet in packets]
    *_, doc_keys, n_words = max(shard_results, key=len)
    totals = np.zeros(len(doc_keys), np.int64)
    for row_deltas, losses, *_ in shard_results:
        totals[np.cumsum(row_deltas)] += losses
    rows = np.flatnonzero(n_words)
    yield pa.record_batch(
        {"doc_key": doc_keys, "n_words": n_words, "loss": totals}
    ).take(rows)


def _blocks(batches: Batches) -> Iterator[tuple[int, ColumnArrays]]:
    for batch in batches:
        for block_id, packet in zip(batch["shard"].to_pylist(), batch["packet"]):
            yield block_id, unpack(packet.as_py())


def _trigram_contexts(ids: np.ndarray, lengths: np.ndarray) -> ColumnArrays:
    """Return the middle and first ids of the trigram ending at each word."""
    positions = ranks(lengths)
    return [np.where(positions >= lag, np.roll(ids, lag), START) for lag in (1, 2)]


def _distinct(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids)
    return ids[equal_run_offsets(ids)[:-1]]


def _count_ngrams(*ngrams: np.ndarray) -> ColumnArrays:
    return _merge_counts([(*ngrams, np.ones_like(ngrams[0]))])


def _partition_counts(shards: np.ndarray, table: ColumnArrays) -> pa.RecordBatch:
    return partition_into_packets(
        shards, lambda indices: _pack_counts(*(column[indices] for column in table))
    )


def _pack_counts(first_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Serialise a sorted table, delta-encoding the first column, whose deltas are mostly 0."""
    return pack(np.diff(first_column, prepend=0), *other_columns)


def _unpack_counts(packet: bytes) -> ColumnArrays:
    """Deserialise a count table, downcasting columns to int32 where the values fit."""

    def downcast(column: np.ndarray) -> np.ndarray:
        return column.astype(np.int32) if column.max(initial=0) < 2**31 else column

    columns = iter_unpack(packet)
    return downcast(np.cumsum(next(columns))), *map(downcast, columns)


def _load_ngram_table(packets: list[bytes], order: int) -> ColumnArrays:
    """Merge the n-gram packets of one ``order``. A single packet is already sorted and summed."""
    if len(packets) == 1:
        return _unpack_counts(packets[0])
    return _merge_counts(
        chain([np.zeros((order + 1, 0), np.int32)], map(_unpack_counts, packets))
    )


def _iter_count_tables(batches: Batches) -> Iterator[ColumnArrays]:
    return (
        _unpack_counts(packet.as_py())
        for batch in batches
        for packet in batch["packet"]
    )


def _merge_counts(tables: Iterable[ColumnArrays]) -> ColumnArrays:
    """Merge tables into one sorted table, summing the counts (the last column) by n-gram."""
    *ngrams, counts = map(np.concatenate, zip(*tables))
    # Split ids into 16-bit digits, which NumPy radix-sorts in linear time.
    digits = [
        (ids >> shift).astype(np.uint16)
        for ids in reversed(ngrams)
        for shift in range(0, int(ids.max(initial=1)).bit_length(), 16)
    ]
    sort_indices = np.lexsort(digits)
    del digits
    for column in (*ngrams, counts):
        column[:] = column[sort_indices]
    del sort_indices
    starts = equal_run_offsets(*ngrams)[:-1]
    counts = np.add.reduceat(counts, starts, dtype=np.int64)
    return *(ids[starts] for ids in ngrams), counts


def _sum_counts_by_shard(packets: DataFrame) -> DataFrame:
    def merge_shard_counts(shard: int, packets: Iterator[bytes]) -> Batches:
        tables = []
        while chunk := list(islice(packets, 1000)):
            tables = [_merge_counts(chain(tables, map(_unpack_counts, chunk)))]
        yield to_packet_batch([shard], [_pack_counts(*tables[0])])

    return store(for_each_shard(packets, merge_shard_counts, PACKET_SCHEMA))
