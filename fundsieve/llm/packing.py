"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The first pass tokenizes each range partition and assigns partition-local token offsets. A prefix
sum over the partition totals converts these into global offsets, which the second pass uses to
split the token stream without a shuffle. Only the final sequence can be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from fundsieve.llm.arrays import to_binary_array, iter_chunks, lengths_to_offsets
from fundsieve.llm.bpe import BpeEncoder
from fundsieve.llm.frames import select_keyed_texts, store
from fundsieve.llm.packets import Batches, broadcast_with_code
from fundsieve.plans.joins import broadcast_if_small

SEQUENCE_LENGTH = 4096
ID_BYTES = 4

_TOKENIZED_SCHEMA = "doc_id long, part long, before long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = 2,
    tokenizer: str | None = None,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields
    only that id. Documents are ordered by id, nulls first, and duplicate rows are each packed.

    The output columns are ``doc_id``; ``start``, the segment's token offset in the document;
    ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in that sequence; and ``ids``, the
    segment's tokens as little-endian 32-bit integers. All other columns of ``docs`` are dropped.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenized = store(_tokenize_documents(docs, BpeEncoder(tokenizer), eos_id))

    # The prefix sum covers only one row per partition, so the global window stays small.
    partition_totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("part")) - col("total")
    partition_offsets = broadcast_if_small(
        partition_totals.select("part", partition_offset.alias("shift"))
    )

    doc_start = col("shift") + col("before")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(call_function("div", pos, lit(length)) for pos in (doc_start, doc_end - 1))
    )
    sequence_start = col("sequence_id") * length
    segment_start = greatest(doc_start, sequence_start)
    offset_in_doc = segment_start - doc_start
    size = least(doc_end, sequence_start + length) - segment_start
    return (
        tokenized.join(partition_offsets, "part")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            offset_in_doc.alias("start"),
            size.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            substring("ids", offset_in_doc * ID_BYTES + 1, size * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with ``ids`` padded to ``length`` and document ``boundaries``.

    Each aggregation group is a single sequence, so it never exceeds ``length`` tokens.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        rpad(ids, length * ID_BYTES, padding).alias("ids"),
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("boundaries"),
    )


def _tokenize_documents(docs: DataFrame, encoder: BpeEncoder, eos_id: int) -> DataFrame:
    """Return each document's token ``ids``, partition (``part``) and local offset (``before``)."""
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def tokenize(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for chunk in iter_chunks(batches):
            ids, lengths = broadcast_encoder.value.encode(chunk["text"])
            token_stream = np.insert(ids.astype("<u4"), np.cumsum(lengths), eos_id)
            offsets = lengths_to_offsets(lengths + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": np.full(len(chunk), partition_id),
                    "before": token_count + offsets[:-1],
                    "doc_tokens": lengths + 1,
                    "ids": to_binary_array(offsets * ID_BYTES, token_stream),
                }
            )
            token_count += offsets[-1]

    sort_keys = ("doc_id", "doc_key")
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
