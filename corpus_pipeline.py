"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory. Every
stage except the last preserves its input columns, regardless of their names. All stages process
very long texts without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fundsieve.llm.decontamination import mark_contaminated
from fundsieve.llm.frames import WORD_PATTERN, eager_shuffle_cleanup
from fundsieve.llm.line_dedup import remove_repeated_lines
from fundsieve.llm.near_duplicates import mark_near_duplicates
from fundsieve.llm.packing import pack_documents
from fundsieve.llm.quality_classifier import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from fundsieve.llm.queries import read_table
from fundsieve.plans.scratch import create_scratch_folder, scratch_scope
from fundsieve.sources.tables import SnapshotTable


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by perplexity, using the trusted documents in ``labels`` as the reference.

    Null texts and texts without words are dropped. If there are no trusted documents, all other
    rows are kept. Rows with a null language use the global threshold across all languages.
    Duplicate rows are kept or dropped together.
    """
    trusted_docs = filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_operator(
        docs, lambda df: classify_by_perplexity(df, trusted_docs), col("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and update ``n_chars`` for the modified texts.

    Documents that lose all their words are dropped. Documents that had no words, or have a null
    text or id, pass through unchanged. Rows with the same id and text are treated as one document
    and have the same lines removed.
    """
    has_removed_lines = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return _filter_by_operator(
        docs,
        lambda df: remove_repeated_lines(df).withColumn("row", row),
        ~has_removed_lines | col("text").rlike(WORD_PATTERN),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity).

    Documents with no words or a null id are not clustered and are always kept. Rows with the same
    id and text are treated as one document and are kept or dropped together.
    """
    return _filter_by_operator(docs, mark_near_duplicates, col("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept.

    The check depends only on the text, so duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = ~col("contaminated")
    return _filter_by_operator(
        docs, lambda df: mark_contaminated(df, benchmark), is_clean
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in 4,096-token sequences.

    A null or empty text yields only the EOS token. Null ids sort first, and duplicate rows are all
    packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    A stage's scratch tables are dropped as soon as its output is written. If ``out_dir`` is set,
    outputs are persisted there by stage name, and an interrupted run resumes after the last
    completed stage. Use a new directory for new input.
    """
    folder = out_dir or create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = SnapshotTable(spark, f"{folder}/{name}")
        if not stage_table.exists():
            with scratch_scope(spark):
                stage_df = stage(spark, docs, sf_dir)
                with eager_shuffle_cleanup(spark):
                    stage_table.replace(stage_df, compression="zstd")
        docs = stage_table.read()
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply an operator and filter its output, nesting input columns to avoid name collisions."""
    input_cols = [name for name in ("doc_id", "text", "lang") if name in docs.columns]
    return (
        operator(docs.select(*input_cols, struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )
