"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents``, ``pages``, ``labels`` and ``benchmark``, stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2

from fundsieve.llm.collocations import mine_collocations
from fundsieve.llm.decontamination import mark_contaminated
from fundsieve.llm.frames import text_or_empty, split_words
from fundsieve.llm.html_extraction import extract_main_text
from fundsieve.llm.line_dedup import remove_repeated_lines
from fundsieve.llm.near_duplicates import mark_near_duplicates
from fundsieve.llm.packing import pack_documents
from fundsieve.llm.pii import replace_personal_data
from fundsieve.llm.quality_classifier import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from fundsieve.llm.quality_rules import METRICS, judge_by_rules
from fundsieve.llm.substring_dedup import remove_repeated_passages
from fundsieve.llm.token_counts import count_tokens
from fundsieve.llm.token_store import write_token_store
from fundsieve.plans.scratch import create_scratch_folder

TOKEN_LIMIT = 2048

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fundsieve.surrogate.secret"
_DEMO_SURROGATE_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules' weighted vote."""
    classified = judge_by_rules(read_table(spark, data_dir, "documents"))
    result_cols = ("base_failed", "kept", "quality_probability", "objections")
    return classified.select("doc_id", *METRICS, *result_cols)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates.

    Set ``spark.fundsieve.surrogate.secret`` for real data. The default key is public,
    so anyone could use it to verify a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)
    pseudonymised = replace_personal_data(read_table(spark, data_dir, "documents"), key)
    return pseudonymised.select("doc_id", "text", "n_replaced", "kinds")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines with at least three lines or six words from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    trusted = filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    classified = classify_by_perplexity(docs, trusted)
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "kept")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(split_words(text_or_empty()), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = mark_contaminated(docs, benchmark)
    return marked.select("doc_id", "contaminated", "item_ids", "overlap")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def stored_token_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token store, then read it back and return each document's offset and checksum."""
    store_dir = out_dir or create_scratch_folder(spark, "tokens")
    stored_docs = write_token_store(
        read_table(spark, data_dir, "documents"), store_dir
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
