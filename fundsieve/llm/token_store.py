"""Compressed storage for a tokenized corpus that can be searched without decoding it.

The token ids of all documents form one stream, which is sharded at document boundaries. Each shard
is a single-record Parquet file under ``shards`` holding a wavelet matrix's bit planes and alphabet,
plus the ids and end offsets of its documents. Spark writes and commits the files, so failed tasks
leave no partial output. The ``index`` table maps each file to its offset in the stream. It is
written last, and a store cannot be opened without it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from fundsieve.errors import InputError
from fundsieve.llm.arrays import (
    to_binary_array,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    equal_run_offsets,
)
from fundsieve.llm.bpe import BpeEncoder
from fundsieve.llm.frames import select_keyed_texts, eager_shuffle_cleanup
from fundsieve.llm.packets import Batches, broadcast_with_code
from fundsieve.llm.wavelet_matrix import WaveletMatrix
from fundsieve.plans.joins import broadcast_if_small
from fundsieve.plans.scratch import materialize
from fundsieve.sources.filesystem import Folder

SHARD_TOKENS = 2**22

_TOKEN_ID_DTYPE = np.dtype("<u4")
_END_OF_STREAM = 2**63 - 1
_LOOKUP_BATCH_SIZE = 2**16

_CODEBOOK_COLUMNS = ("alphabet", "code_lengths", "counts")
_SHARD_SCHEMA = (
    "part long, before long, size long, doc_ids array<long>, doc_ends array<long>, "
    "alphabet array<long>, code_lengths array<long>, counts array<long>, planes array<binary>"
)

_ShardMapper = Callable[[WaveletMatrix, int, pa.StructScalar], Iterable[dict]]


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int = 1,
    tokenizer: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize the documents into a store at ``folder``, which must be new, and return the store.

    Each document is stored as its token ids followed by ``end_id``, so a null or empty text is just
    ``end_id``. Documents are sorted by id, nulls first, with ties broken by a hash of the text.
    Duplicate rows are kept. A shard holds about ``shard_tokens`` tokens, but can be larger because
    documents are never split. Empty input produces an empty store. Other columns are ignored.
    """
    if shard_tokens < 1 or end_id < 0:
        raise ValueError("a shard needs room for a token, and ids are not negative")
    spark = docs.sparkSession
    shards = _build_shards(docs, BpeEncoder(tokenizer), end_id, shard_tokens)
    write_options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    with eager_shuffle_cleanup(spark):
        shards.write.options(**write_options).parquet(f"{folder}/shards")

    shard_files = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    # Aggregate to one row per range partition to keep the unpartitioned prefix sum small.
    partition_totals = shard_files.groupBy("part").agg(F.sum("size").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    (
        shard_files.select(
            "part", "before", "size", col("_metadata.file_name").alias("file")
        )
        .join(partition_totals.select("part", partition_offset.alias("shift")), "part")
        .selectExpr("file", "part", "shift + before AS start", "size")
        .write.parquet(f"{folder}/index")
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for :func:`write_token_store` output. Positions are zero-based stream offsets."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not Folder(spark, folder).holds("index/_SUCCESS"):
            raise InputError(f"there is no complete token store at {folder}")
        self._spark = spark
        self._folder = f"{folder}/shards"
        self._index = spark.read.parquet(f"{folder}/index")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

        def decode_documents(
            matrix: WaveletMatrix, shard_start: int, shard: pa.StructScalar
        ) -> Iterator[dict]:
            offsets = np.append(0, shard["doc_ends"].values)
            yield {
                "doc_id": shard["doc_ids"].values,
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    offsets * _TOKEN_ID_DTYPE.itemsize,
                    matrix.decode().astype(_TOKEN_ID_DTYPE),
                ),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _map_shards(
            self._read([self._folder]), decode_documents, schema, "doc_ids", "doc_ends"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping those out of range."""

        def get_bucket(position: Column) -> Column:
            return call_function("div", position, lit(SHARD_TOKENS))

        def lookup_tokens(
            matrix: WaveletMatrix, shard_start: int, shard: pa.StructScalar
        ) -> Iterator[dict]:
            for batch in _batched(shard["positions"].values.to_numpy()):
                yield {
                    "position": batch,
                    "token_id": matrix.access(batch - shard_start),
                }

        position = col("position").cast("long")
        last_position = expr("start + size - 1")
        buckets = explode(sequence(get_bucket(col("start")), get_bucket(last_position)))
        positions_by_shard = materialize(
            positions.select(position, get_bucket(position).alias("stretch"))
            .distinct()
            .join(self._index.withColumn("stretch", buckets), "stretch")
            .filter(position.between(col("start"), last_position))
            .groupBy("file", "start")
            .agg(collect_list("position").alias("positions"))
        )
        shards = self._read(self._paths(positions_by_shard)).join(
            positions_by_shard, "start"
        )
        return _map_shards(
            shards, lookup_tokens, "position long, token_id long", "positions"
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = _END_OF_STREAM
    ) -> DataFrame:
        """Return the ``count`` of each ``token_id`` in the position range ``[start, end)``."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(
            matrix: WaveletMatrix, shard_start: int, _: pa.StructScalar
        ) -> Iterator[dict]:
            local_range = np.clip(
                [start - shard_start, end - shard_start], 0, len(matrix)
            )
            counts = [
                len(range(*matrix.rank(token_id, local_range)))
                for token_id in distinct_ids
            ]
            yield {
                "token_id": np.array(distinct_ids, np.int64),
                "count": np.array(counts, np.int64),
            }

        schema = "token_id long, count long"
        zero_counts = self._spark.createDataFrame(
            [(token_id, 0) for token_id in distinct_ids], schema
        )
        shard_counts = _map_shards(
            self._between(start, end), count_in_shard, schema
        ).union(zero_counts)
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(
        self, phrase: Sequence[int], start: int = 0, end: int = _END_OF_STREAM
    ) -> DataFrame:
        """Return each ``position`` in ``[start, end)`` where a match of ``phrase`` begins.

        Each match includes its ``doc_id`` and ``offset`` in that document, and never spans
        documents. Each shard locates the phrase's rarest token and checks only the tokens around it.
        """
        if not phrase:
            raise ValueError("a phrase needs at least one token")

        def search_shard(
            matrix: WaveletMatrix, shard_start: int, shard: pa.StructScalar
        ) -> Iterator[dict]:
            offsets = np.append(0, shard["doc_ends"].values)
            for match_starts in _find_phrase_starts(matrix, phrase):
                rows = np.searchsorted(offsets, match_starts, side="right") - 1
                in_bounds = match_starts + len(phrase) <= offsets[rows + 1]
                in_bounds &= (shard_start + match_starts >= start) & (
                    shard_start + match_starts < end
                )
                yield {
                    "position": shard_start + match_starts[in_bounds],
                    "doc_id": shard["doc_ids"].values.take(rows[in_bounds]),
                    "offset": (match_starts - offsets[rows])[in_bounds],
                }

        schema = "position long, doc_id long, offset long"
        return _map_shards(
            self._between(start, end), search_shard, schema, "doc_ids", "doc_ends"
        )

    def _between(self, start: int, end: int) -> DataFrame:
        overlaps = (col("start") < end) & (expr("start + size") > start)
        return self._read(self._paths(self._index.filter(overlaps)))

    def _paths(self, entries: DataFrame) -> list[str]:
        return [
            f"{self._folder}/{file}" for (file,) in entries.select("file").collect()
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        """Read the shards at ``paths`` and add each shard's ``start`` offset in the stream."""
        partition_offsets = broadcast_if_small(
            self._index.groupBy("part").agg(F.min("start").alias("shift"))
        )
        shards = self._spark.read.schema(_SHARD_SCHEMA).parquet(*paths)
        return shards.join(partition_offsets, "part").withColumn(
            "start", expr("shift + before")
        )


def _build_shards(
    docs: DataFrame, encoder: BpeEncoder, end_id: int, shard_tokens: int
) -> DataFrame:
    """Build shards per range partition. ``before`` is a shard's token offset within its ``part``."""
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def iter_shard_segments(batches: Batches) -> Iterator[tuple]:
        """Yield (shard id, doc ids, lengths, tokens) for documents that start in the same shard."""
        chunk_offset = 0
        for chunk in iter_chunks(batches):
            ids, lengths = broadcast_encoder.value.encode(chunk["text"])
            stream = np.insert(ids, np.cumsum(lengths), end_id)
            offsets = lengths_to_offsets(lengths + 1)
            shard_ids = (chunk_offset + offsets[:-1]) // shard_tokens
            boundaries = equal_run_offsets(shard_ids)
            for start, end in zip(boundaries, boundaries[1:]):
                tokens = stream[offsets[start] : offsets[end]]
                yield shard_ids[start], chunk["doc_id"][start:end], lengths[
                    start:end
                ] + 1, tokens
            chunk_offset += offsets[-1]

    def build_partition_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        shard_offset = 0
        for _, segments in groupby(iter_shard_segments(batches), key=itemgetter(0)):
            _, doc_ids, doc_lengths, tokens = zip(*segments)
            matrix = WaveletMatrix.of(np.concatenate(tokens))
            arrays = {
                "doc_ids": pa.concat_arrays(doc_ids),
                "doc_ends": np.cumsum(np.concatenate(doc_lengths)),
                **{name: getattr(matrix, name) for name in _CODEBOOK_COLUMNS},
                "planes": [plane.packed for plane in matrix.planes],
            }
            row = {
                name: to_list_array([0, len(values)], values)
                for name, values in arrays.items()
            }
            metadata = {
                "part": [partition_id],
                "before": [shard_offset],
                "size": [len(matrix)],
            }
            yield pa.record_batch(metadata | row)
            shard_offset += len(matrix)

    # The order of identical rows does not matter, so split them by source partition to limit skew.
    sort_keys = ("doc_id", "doc_key", "source")
    texts = select_keyed_texts(docs).withColumn("source", spark_partition_id())
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_partition_shards, _SHARD_SCHEMA)
    )


def _map_shards(
    shards: DataFrame, mapper: _ShardMapper, schema: str, *columns: str
) -> DataFrame:
    """Apply ``mapper(matrix, start, shard)`` to each shard, including ``columns`` in ``shard``."""

    def map_partition(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            codebook = (shard[name].values.to_numpy() for name in _CODEBOOK_COLUMNS)
            matrix = WaveletMatrix(*codebook, shard["planes"].as_py())
            yield from map(
                pa.record_batch, mapper(matrix, shard["start"].as_py(), shard)
            )

    return shards.select("start", *_CODEBOOK_COLUMNS, "planes", *columns).mapInArrow(
        map_partition, schema
    )


def _find_phrase_starts(
    matrix: WaveletMatrix, phrase: Sequence[int]
) -> Iterator[np.ndarray]:
    frequencies = [
        matrix.rank(token_id, np.array([len(matrix)])).item() for token_id in phrase
    ]
    rarest_offset, *other_offsets = np.argsort(frequencies)
    for ranks in _batched(np.arange(frequencies[rarest_offset])):
        starts = matrix.select(phrase[rarest_offset], ranks) - rarest_offset
        starts = starts[(starts >= 0) & (starts + len(phrase) <= len(matrix))]
        for offset in other_offsets:
            starts = starts[matrix.access(starts + offset) == phrase[offset]]
        yield starts


def _batched(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[i : i + _LOOKUP_BATCH_SIZE]
        for i in range(0, len(values), _LOOKUP_BATCH_SIZE)
    )
