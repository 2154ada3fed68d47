"""Utilities for shuffling compressed arrays instead of individual rows.

Some operators shuffle one entry per word in the corpus. As rows, these entries would be several
times larger than the text. Each task therefore packs all its entries for a shard into a single
compressed binary value, called a packet, and Spark shuffles the packets.
"""

from __future__ import annotations

import pickle
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from fundsieve.llm.arrays import equal_run_offsets

PACKET_SCHEMA = "shard long, packet binary"

Batches = Iterator[pa.RecordBatch]
ColumnArrays = Sequence[np.ndarray]

_COLUMN_HEAD, _PLANE_HEAD = "<IqB", "<I"
_VECTOR_SLICE = 2**16


def pack(*columns: np.ndarray) -> bytes:
    """Serialize integer arrays with frame-of-reference encoding, compressing each byte plane."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for column in columns:
        values = column.astype("<i8")
        min_value = int(values.min()) if len(values) else 0
        residuals = (values - min_value).view("<u8")
        byte_width = (int(residuals.max(initial=0)).bit_length() + 7) // 8
        parts.append(struct.pack(_COLUMN_HEAD, len(values), min_value, byte_width))
        for byte_index in range(byte_width):
            plane = compressor.compress(residuals.view(np.uint8)[byte_index::8].copy())
            parts += [struct.pack(_PLANE_HEAD, len(plane)), plane]
    return b"".join(parts)


def unpack(packet: bytes) -> ColumnArrays:
    """Deserialize a packet into int64 arrays."""
    return list(iter_unpack(packet))


def iter_unpack(packet: bytes) -> Iterator[np.ndarray]:
    """Like :func:`unpack`, but yield one array at a time so callers can limit memory use."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(packet):
        length, min_value, byte_width = struct.unpack_from(_COLUMN_HEAD, packet, offset)
        offset += struct.calcsize(_COLUMN_HEAD)
        values = np.zeros(length, "<i8")
        for byte_index in range(byte_width):
            (compressed_size,) = struct.unpack_from(_PLANE_HEAD, packet, offset)
            offset += struct.calcsize(_PLANE_HEAD) + compressed_size
            plane = decompressor.decompress(packet[offset - compressed_size : offset])
            values.view(np.uint8)[byte_index::8] = np.frombuffer(plane, np.uint8)
        values += min_value
        yield values


def to_packet_batch(shards: Iterable[int], packets: Iterable[bytes]) -> pa.RecordBatch:
    """Build a record batch matching :data:`PACKET_SCHEMA`."""
    columns = [pa.array(shards, pa.int64()), pa.array(packets, pa.binary())]
    return pa.record_batch(columns, ["shard", "packet"])


def partition_into_packets(
    shards: np.ndarray, build_packet: Callable[[np.ndarray], bytes]
) -> pa.RecordBatch:
    """Build one packet per distinct shard from the indices of its entries, in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = equal_run_offsets(shards[order])
    packets = [
        build_packet(order[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return to_packet_batch(shards[order[offsets[:-1]]], packets)


def for_each_shard(
    packets: DataFrame,
    process_shard: Callable[[int, Iterator[bytes]], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Repartition by shard and stream each shard through ``process_shard(shard, packets)``."""
    partitioned = packets.repartition("shard").sortWithinPartitions("shard", *order_by)
    return partitioned.mapInArrow(make_shard_mapper(process_shard), schema)


def make_shard_mapper(
    process_shard: Callable[[int, Iterator[bytes]], Iterable],
) -> Callable:
    """Return a function that flat-maps ``process_shard`` over the shards in shard-sorted batches."""

    def map_shards(batches: Batches) -> Iterator:
        rows = (
            (shard, packet.as_py())
            for batch in batches
            for shard, packet in zip(batch["shard"].to_pylist(), batch["packet"])
        )
        for shard, group in groupby(rows, key=itemgetter(0)):
            yield from process_shard(shard, map(itemgetter(1), group))

    return map_shards


def sum_vectors(
    df: DataFrame, length: int, accumulate: Callable[[Batches, np.ndarray], None]
) -> np.ndarray:
    """Sum the per-partition integer vectors populated by ``accumulate(batches, vector)``.

    The vectors are summed slice by slice on the executors, so the driver only collects the total.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        vector = np.zeros(length, np.int64)
        accumulate(batches, vector)
        for start in range(0, length, _VECTOR_SLICE):
            if (vector_slice := vector[start : start + _VECTOR_SLICE]).any():
                yield to_packet_batch(
                    [start], [pack(np.abs(vector_slice), vector_slice < 0)]
                )

    def merge_partial_sums(start: int, packets: Iterator[bytes]) -> Batches:
        total = sum(
            np.where(is_negative, -magnitude, magnitude)
            for magnitude, is_negative in map(unpack, packets)
        )
        yield to_packet_batch([start], [pack(total)])

    result = np.zeros(length, np.int64)
    totals = for_each_shard(
        df.mapInArrow(compute_partial_sums, PACKET_SCHEMA),
        merge_partial_sums,
        PACKET_SCHEMA,
    )
    for start, packet in totals.collect():
        result[start : start + _VECTOR_SLICE] = unpack(packet)[0]
    return result


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package with its code. Its size must be bounded by parameters."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object) -> None:
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
