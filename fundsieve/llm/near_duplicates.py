"""Near-duplicate document clustering.

Documents that share a MinHash LSH bucket are candidates, and every edge is verified against the
full shingle sets. Buckets are never capped or expanded into all their pairs:

1. Documents with identical shingle sets are deduplicated, keeping the first as the representative.
2. Every bucket member is compared with the bucket's first document. This resolves a cluster of
   near-duplicates of any size in a linear number of comparisons.
3. If a bucket still spans several components, an exact prefix filter (Xiao et al., 2008) finds
   the few cross-component pairs that could meet the similarity threshold.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from fundsieve.llm.arrays import iter_chunks, parent_indices, ranks
from fundsieve.llm.frames import annotate, hint_shuffle_hash, select_keyed_texts, store
from fundsieve.llm.minhash import (
    LshBanding,
    share_a_bucket,
    compute_shingle_sets,
    compute_signatures,
    assign_lsh_buckets,
)
from fundsieve.llm.packets import Batches, broadcast_with_code, sum_vectors
from fundsieve.network.components import connected_components
from fundsieve.plans.joins import salted_join, observe_hot_keys
from fundsieve.plans.scratch import materialize_and_count
from fundsieve.plans.sizes import compact_partitions, get_shuffle_partitions

# Shingles are sorted by these hashed counts. Any order is correct; this one puts frequent ones last.
_FREQUENCY_COUNTERS = 2**20

_PREFIX_SCHEMA = "shingle long, doc_id long, component long, size long, rest long"


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Flag near-duplicates by adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    Two documents are linked if the Jaccard similarity of their word shingle sets, with A-Z
    lower-cased, is at least ``similarity``. ``component_id`` is the minimum id in the connected
    component, and only that document is ``kept``. For a threshold far below 0.8, choose a
    ``banding`` based on its false negative probability.

    A text shorter than one shingle counts as a single shingle. Documents with no words or a null
    id are never linked and always kept. Duplicate rows count as one document.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    texts = select_keyed_texts(docs)
    signatures, (hot_set_keys,) = _store_with_hot_keys(
        compute_signatures(texts, shingle_words, banding), "set_key"
    )
    first_doc = F.min(struct("doc_id", "doc_key")).alias("first")
    distinct_sets = (
        signatures.filter(isnotnull("doc_id"))
        .groupBy("set_key")
        .agg(first_doc, first("halves").alias("halves"))
        .select("set_key", "first.*", "halves")
    )
    distinct_sets = store(compact_partitions(distinct_sets, signatures.count()))
    search = _SimilaritySearch(
        texts, distinct_sets, shingle_words, Fraction(str(similarity)), banding
    )
    set_components = _with_component(distinct_sets, search.components()).select(
        "set_key", "component"
    )
    documents = signatures.select("doc_id", "doc_key", "n_shingles", "set_key")
    annotations = salted_join(
        documents, set_components, ["set_key"], hot_set_keys, "left"
    ).distinct()

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        component = when(
            isnotnull("doc_id"), coalesce(annotation["component"], "doc_id")
        )
        return {
            "n_shingles": coalesce(annotation["n_shingles"], lit(0)),
            "component_id": component,
            "kept": component.eqNullSafe(col("doc_id")),
        }

    return annotate(docs, annotations, build_output_columns)


class _SimilaritySearch:
    """Similarity self-join over distinct shingle sets, each identified by its first document."""

    def __init__(
        self,
        texts: DataFrame,
        distinct_sets: DataFrame,
        width: int,
        threshold: Fraction,
        banding: LshBanding,
    ) -> None:
        self.width = width
        self.threshold = threshold
        self.banding = banding
        self.size = distinct_sets.count()
        num_partitions = get_shuffle_partitions(distinct_sets.sparkSession)
        bucket_keys = assign_lsh_buckets(
            distinct_sets.repartition(num_partitions, "doc_id"), banding
        )
        buckets = self._store(
            bucket_keys.groupBy("bucket")
            .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
            .filter("size > 1")
        )
        # A bucket is hot if it exceeds the average partition size, which bounds the hot bucket count.
        is_hot = col("size") > self.size * len(banding.tables()) / num_partitions
        self.hot = [row["bucket"] for row in buckets.filter(is_hot).collect()]
        self.members = self._store(
            self._by_bucket(bucket_keys, buckets.drop("size"), "inner")
        )

        candidate_docs = distinct_sets.join(
            self.members.select("doc_id").distinct(), "doc_id"
        ).drop("set_key")
        join_keys = ["doc_id", "doc_key"]
        self.texts = self._store(
            texts.join(hint_shuffle_hash(candidate_docs), join_keys).dropDuplicates(
                join_keys
            )
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each linked ``doc_id``."""
        non_leaders = self.members.filter("doc_id <> leader")
        leader_pairs = non_leaders.selectExpr(
            "leader AS src", "doc_id AS dst"
        ).distinct()
        components = _find_components(self._confirmed(leader_pairs))

        labelled = _with_component(non_leaders.drop("leader"), components)
        is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
        mixed_buckets = labelled.groupBy("bucket").agg(is_mixed).filter("is_mixed")
        unresolved_ids = (
            self._by_bucket(non_leaders, mixed_buckets, "left_semi")
            .select("doc_id")
            .distinct()
        )
        unresolved = _with_component(
            self.texts.drop("halves").join(unresolved_ids, "doc_id"), components
        )
        unresolved, num_unresolved = materialize_and_count(
            store, compact_partitions(unresolved, self.size)
        )
        if not num_unresolved:
            return components
        edges = self._confirmed(
            self._in_one_bucket(self._with_common_prefix(unresolved))
        )
        return (
            components if edges.isEmpty() else _find_components(edges.union(components))
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return store(compact_partitions(df, self.size))

    def _by_bucket(self, members: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
        return salted_join(
            members, hint_shuffle_hash(buckets), ["bucket"], self.hot, how
        )

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        """Join ``column`` onto each pair for both its ``src`` and ``dst`` documents."""
        joined, hot_keys = _store_with_hot_keys(
            compact_partitions(pairs, self.size), "dst", "src"
        )
        for endpoint, hot_ids in zip(("dst", "src"), hot_keys):
            lookup = self.texts.selectExpr(
                f"doc_id AS {endpoint}", f"{column} AS {endpoint}_{column}"
            )
            joined = salted_join(
                joined, hint_shuffle_hash(lookup), [endpoint], hot_ids, "inner"
            )
        return joined

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose exact Jaccard similarity, recomputed from text, meets the threshold."""
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()

        def meets_threshold(src_text: pa.Scalar, dst_text: pa.Scalar) -> bool:
            src_set, dst_set = (
                _exact_shingles(text.as_py(), width) for text in (src_text, dst_text)
            )
            overlap = len(src_set & dst_set)
            return denominator * overlap >= numerator * (
                len(src_set) + len(dst_set) - overlap
            )

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                is_similar = pa.array(
                    map(meets_threshold, batch["src_text"], batch["dst_text"]),
                    pa.bool_(),
                )
                yield batch.select(["src", "dst"]).filter(is_similar)

        candidates = compact_partitions(self._with_both(pairs, "text"), self.size)
        return store(candidates.mapInArrow(verify_pairs, "src long, dst long"))

    def _in_one_bucket(self, pairs: DataFrame) -> DataFrame:
        has_shared_bucket = share_a_bucket(
            col("src_halves"), col("dst_halves"), self.banding
        )
        return (
            self._with_both(pairs, "halves")
            .filter(has_shared_bucket)
            .select("src", "dst")
        )

    def _with_common_prefix(self, texts: DataFrame) -> DataFrame:
        """Return the cross-component candidate pairs that pass the prefix filter.

        With shingles in a global order, two sets can only be similar if each one's suffix,
        starting at their first shared shingle, is at least as long as the required overlap.
        """
        numerator, denominator = self.threshold.as_integer_ratio()

        def can_meet_threshold(suffix_length: Column, combined_size: Column) -> Column:
            return (
                suffix_length * (numerator + denominator) >= combined_size * numerator
            )

        probe_prefixes, (hot_shingles,) = _store_with_hot_keys(
            self._prefixes(texts), "shingle"
        )
        index_prefixes = probe_prefixes.filter(
            can_meet_threshold(col("rest"), 2 * col("size"))
        ).toDF("shingle", "src", "src_component", "src_size", "src_rest")
        # Join at the component level first to avoid generating pairs within a component.
        shingle_components = index_prefixes.select(
            "shingle", "src_component"
        ).distinct()
        probes = salted_join(
            probe_prefixes, shingle_components, ["shingle"], hot_shingles, "inner"
        )
        probes = probes.filter("component <> src_component")
        return (
            salted_join(
                index_prefixes,
                probes,
                ["shingle", "src_component"],
                hot_shingles,
                "inner",
            )
            .filter(struct("src_size", "src") < struct("size", "doc_id"))
            .filter(
                can_meet_threshold(
                    least("rest", "src_rest"), col("size") + col("src_size")
                )
            )
            .selectExpr("src", "doc_id AS dst")
            .distinct()
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return each text's rarest shingles, with the set ``size`` and suffix length (``rest``)."""
        width, (numerator, denominator) = self.width, self.threshold.as_integer_ratio()

        def count_shingles(batches: Batches, counts: np.ndarray) -> None:
            for chunk in iter_chunks(batches):
                shingles = np.concatenate(compute_shingle_sets(chunk["text"], width))
                np.add.at(counts, shingles % _FREQUENCY_COUNTERS, 1)

        counts = broadcast_with_code(
            texts.sparkSession, sum_vectors(texts, _FREQUENCY_COUNTERS, count_shingles)
        )

        def extract_prefixes(batches: Batches) -> Batches:
            for chunk in iter_chunks(batches):
                shingle_sets = compute_shingle_sets(chunk["text"], width)
                sizes = np.array([len(s) for s in shingle_sets])
                shingles = np.concatenate(shingle_sets)
                row_indices = parent_indices(sizes)
                order = np.lexsort(
                    (
                        shingles,
                        counts.value[shingles % _FREQUENCY_COUNTERS],
                        row_indices,
                    )
                )
                suffix_lengths = sizes[row_indices] - ranks(sizes)
                in_prefix = (
                    suffix_lengths * denominator >= sizes[row_indices] * numerator
                )
                yield pa.record_batch(
                    {
                        "shingle": shingles[order[in_prefix]].view(np.int64),
                        "doc_id": chunk["doc_id"].take(row_indices[in_prefix]),
                        "component": chunk["component"].take(row_indices[in_prefix]),
                        "size": sizes[row_indices[in_prefix]],
                        "rest": suffix_lengths[in_prefix],
                    }
                )

        return texts.mapInArrow(extract_prefixes, _PREFIX_SCHEMA)


def _exact_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("vertex", "doc_id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _store_with_hot_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, list[list]]:
    """Materialize the DataFrame and return it with the hot values of each column in ``keys``."""
    hot_key_getters = []
    for key in keys:
        df, get_hot_keys = observe_hot_keys(df, key)
        hot_key_getters.append(get_hot_keys)
    return store(df), [get_hot_keys() for get_hot_keys in hot_key_getters]
