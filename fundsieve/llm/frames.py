"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from fundsieve.llm.arrays import CHUNK_BYTES
from fundsieve.plans.scratch import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that also disambiguates duplicate or null IDs."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``doc_key`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``docs`` with ``results`` and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per document. The join keys are ``doc_key`` and, if
    present, ``doc_id``. ``build_columns`` receives the matching row as a struct, which is null for
    unmatched documents.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_finding")
    join_condition = col(key_col) == col(result_col)["doc_key"]
    if "doc_id" in results.columns:
        join_condition &= col("doc_id").eqNullSafe(col(result_col)["doc_id"])
    lookup = hint_shuffle_hash(results).select(
        struct(*results.columns).alias(result_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        lookup, join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side to avoid sorting the wide side.

    These lookup tables grow with the corpus, so they are always partitioned and never broadcast.
    """
    return lookup.hint("shuffle_hash")


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared scratch directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(frame.sparkSession):
        return materialize(frame, compression="zstd")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action deletes its shuffle files as soon as it completes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that limits Arrow batches sent to Python to about ``CHUNK_BYTES``.

    Texts and packets otherwise fill 64 MB batches, which are held both off-heap by the JVM and in
    the Python worker.
    """
    return _override_conf(spark, _BATCH_BYTES_CONF, str(CHUNK_BYTES))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
