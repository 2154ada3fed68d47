"""Per-document token counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from fundsieve.llm.arrays import iter_chunks
from fundsieve.llm.bpe import BpeEncoder
from fundsieve.llm.frames import text_or_empty
from fundsieve.llm.packets import broadcast_with_code


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the full length of each text in UTF-8 bytes and in tokens.

    ``tokenizer`` is the path to a byte-level BPE file in the ``tokenizers`` format, and is read
    only on the driver. No special tokens are added; a special token that appears literally in a
    text counts as one token. Both counts are 0 for null and empty texts. No shuffle is required.
    """
    encoder = broadcast_with_code(docs.sparkSession, BpeEncoder(tokenizer))

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate([encoder.value.count(chunk["text"]) for chunk in chunks])
        )

    text = text_or_empty()
    size_columns = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": token_count(text),
    }
    return docs.withColumns(size_columns)
