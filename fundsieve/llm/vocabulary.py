"""Language model vocabulary: all words seen at least twice, plus classes for unknown words.

Words keep their case and punctuation and are identified by a 64-bit hash. The vocabulary grows with
the corpus, so it is sharded by that hash and is never collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, sequence

from fundsieve.llm.arrays import Words, iter_chunks, find_in_sorted, ranks
from fundsieve.llm.frames import store
from fundsieve.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    ColumnArrays,
    partition_into_packets,
    for_each_shard,
    pack,
    to_packet_batch,
    unpack,
)
from fundsieve.plans.sizes import get_shuffle_partitions

START, STUTTER, _FIRST_SHAPE = 0, 1, 2

# Byte classes: uppercase, digits, punctuation and other symbols. Any other byte counts as a letter.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (byte in group)
            for class_id, group in enumerate(_BYTE_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
FIRST_WORD_ID = _FIRST_SHAPE + _NUM_BYTE_CLASSES**3

# In the encoding join, the first byte of each packet is a type tag.
_TABLE, _WORDS, _BLOCK = b"t", b"w", b"b"


class Vocabulary(NamedTuple):
    """A sharded vocabulary of ``size`` words and word classes.

    ``words`` has one packet of sorted hashes and their ids per shard, optionally followed by
    delta-encoded sorted ids and a weight for each of those ids.
    """

    words: DataFrame
    shards: int
    size: int

    def weighted(self, weights: DataFrame) -> Vocabulary:
        """Return a copy of the vocabulary with ``weights`` attached.

        ``weights`` has one packet of id deltas and weights per shard (see :func:`get_shard_ids`).
        """
        joined = self.words.join(
            weights.withColumnRenamed("packet", "weights"), "shard"
        )
        words = joined.select("shard", concat("packet", "weights").alias("packet"))
        return self._replace(words=store(words))


def get_shard_ids(ids: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the vocabulary shard that each word id belongs to."""
    return (ids - FIRST_WORD_ID) % num_shards


def spelling_cost(ids: np.ndarray, vocab_size: int) -> np.ndarray:
    """Return the cost in nats of identifying a word given its id.

    Each word class is assumed to contain ``vocab_size`` equally likely words.
    """
    return np.where(ids < FIRST_WORD_ID, math.log(vocab_size), 0.0)


def build_vocabulary(texts: DataFrame, words_per_shard: int) -> Vocabulary:
    """Build a vocabulary with one shard per ``words_per_shard`` occurrences of its words.

    Words that occur only once are excluded, so that even a small corpus gives an estimate of how
    often unknown words of each shape occur.
    """

    def count_words(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words, counts = np.unique(Words(chunk["text"]).hashes(), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    counts = (
        texts.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    known_words = store(counts.filter("n > 1"))
    num_words, total_count = known_words.agg(count("*"), F.sum("n")).first()
    num_shards = math.ceil((total_count or 1) / words_per_shard)

    def partition_counts(batches: Batches) -> Batches:
        for batch in batches:
            hashes, counts = batch["word"].to_numpy(), batch["n"].to_numpy()
            yield partition_into_packets(
                hashes % num_shards,
                lambda indices: pack(hashes[indices], counts[indices]),
            )

    # Frequent words get small ids, which pack well.
    def assign_ids(shard: int, packets: Iterator[bytes]) -> Batches:
        hashes, counts = map(np.concatenate, zip(*map(unpack, packets)))
        order = np.argsort(hashes)
        rank = np.argsort(np.argsort(-counts[order], kind="stable"))
        yield to_packet_batch(
            [shard], [pack(hashes[order], FIRST_WORD_ID + rank * num_shards + shard)]
        )

    words = store(
        for_each_shard(
            known_words.mapInArrow(partition_counts, PACKET_SCHEMA),
            assign_ids,
            PACKET_SCHEMA,
        )
    )
    return Vocabulary(words, num_shards, FIRST_WORD_ID + num_words)


def encode(vocabulary: Vocabulary, texts: DataFrame) -> DataFrame:
    """Encode texts as numbered blocks of word ids, looking up each distinct word once per block.

    A block's packet holds each text's ``doc_key`` and word count, the concatenated ids of all
    words, and the weights of the distinct ids in id order. Word classes have weight 0.

    An out-of-vocabulary word gets the id of its shape: the classes of its first byte and its last
    two bytes. A word is also treated as unknown from its third consecutive occurrence on, because
    such repetitive text would otherwise score as likely as the word itself.
    """
    num_shards = vocabulary.shards
    num_replicas = math.ceil(get_shuffle_partitions(texts.sparkSession) / num_shards)

    def build_requests(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for chunk_index, chunk in enumerate(iter_chunks(batches)):
            block = partition_id << 32 | chunk_index
            hashes, shapes, word_indices, lengths = _extract_distinct_words(
                chunk["text"]
            )
            shard_ids = hashes % num_shards
            replica_ids = (
                shard_ids * num_replicas + (partition_id + chunk_index) % num_replicas
            )
            yield partition_into_packets(
                replica_ids,
                lambda indices: _WORDS + pack(np.array([block]), hashes[indices]),
            )
            # Pass the block through the lookup under a negative key, so it cannot match a shard.
            block_payload = pack(
                chunk["doc_key"].to_numpy(), lengths, word_indices, shapes, shard_ids
            )
            yield to_packet_batch([~block], [_BLOCK + block_payload])

    replica_id = explode(
        sequence(col("shard") * num_replicas, (col("shard") + 1) * num_replicas - 1)
    )
    lookup_tables = vocabulary.words.select(
        replica_id, concat(lit(_TABLE), "packet"), lit(False)
    )
    # Sort so that a retried task splits its partition into the same blocks.
    requests = texts.sortWithinPartitions("doc_key").mapInArrow(
        build_requests, PACKET_SCHEMA
    )
    packets = requests.withColumn("asks", lit(True)).union(lookup_tables)
    responses = for_each_shard(
        packets, _lookup_word_ids, PACKET_SCHEMA, order_by=["asks"]
    )
    return for_each_shard(responses, _apply_word_ids, PACKET_SCHEMA)


def _extract_distinct_words(texts: pa.Array) -> ColumnArrays:
    """Return distinct word hashes and shapes, each word's index, and each text's word count.

    Indices start at 1 for the most frequent word. Index 0 marks a ``STUTTER``: the third or later
    consecutive occurrence of a word.
    """
    words = Words(texts)
    hashes, word_indices, counts = np.unique(
        words.hashes(), return_inverse=True, return_counts=True
    )
    example_positions = np.empty(len(hashes), np.int64)
    example_positions[word_indices] = np.arange(len(word_indices))
    starts = words.starts[example_positions]
    ends = words.ends[example_positions]
    shape_offsets = (starts, np.maximum(ends - 2, starts), ends - 1)
    shapes = sum(
        _BYTE_TO_CLASS[words.data[offsets]] * _NUM_BYTE_CLASSES**i
        for i, offsets in enumerate(shape_offsets)
    )

    order = np.lexsort((shapes, -counts))
    word_indices = 1 + np.argsort(order)[word_indices]
    is_repeat = word_indices[1:] == word_indices[:-1]
    word_indices[2:][
        is_repeat[1:] & is_repeat[:-1] & (ranks(words.counts)[2:] >= 2)
    ] = 0
    return (
        hashes.view(np.int64)[order],
        _FIRST_SHAPE + shapes[order],
        word_indices,
        words.counts,
    )


def _lookup_word_ids(shard: int, packets: Iterator[bytes]) -> Batches:
    """Look up each requested word's id (-1 if unknown) and weight. The table must arrive first."""
    hashes = np.zeros(0, np.int64)
    ids = np.array([-1])
    weights = np.array([0])
    for packet in packets:
        if packet.startswith(_BLOCK):
            yield to_packet_batch([~shard], [packet])
        elif packet.startswith(_TABLE):
            hashes, ids, *weight_arrays = unpack(packet[1:])
            id_deltas, weights = weight_arrays or np.zeros((2, 0), np.int64)
            ids = np.append(ids, -1)
            weights = np.append(weights, 0)[find_in_sorted(np.cumsum(id_deltas), ids)]
        else:
            block, requested_hashes = unpack(packet[1:])
            indices = find_in_sorted(hashes, requested_hashes)
            yield to_packet_batch(
                block,
                [_WORDS + pack(np.array([shard]), ids[indices], weights[indices])],
            )


def _apply_word_ids(block: int, packets: Iterator[bytes]) -> Batches:
    responses = {-1: np.zeros((2, 0), np.int64)}
    for packet in packets:
        if packet.startswith(_BLOCK):
            doc_keys, lengths, word_indices, shapes, shard_ids = unpack(packet[1:])
        else:
            (shard,), *response = unpack(packet[1:])
            responses[shard] = response
    inverse_order = np.argsort(np.argsort(shard_ids, kind="stable"))
    ids, weights = np.hstack([responses[shard] for shard in sorted(responses)])[
        :, inverse_order
    ]
    ids = np.append(STUTTER, np.where(ids < 0, shapes, ids))
    weights = np.append(0, weights)
    used_indices = np.flatnonzero(np.bincount(word_indices))
    distinct_indices = used_indices[np.unique(ids[used_indices], return_index=True)[1]]
    yield to_packet_batch(
        [block], [pack(doc_keys, lengths, ids[word_indices], weights[distinct_indices])]
    )
