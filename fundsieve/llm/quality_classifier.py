"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from fundsieve.functions.arithmetic import or_zero
from fundsieve.llm.frames import (
    annotate,
    document_key,
    eager_shuffle_cleanup,
    store,
    text_or_empty,
    unique_column_name,
)
from fundsieve.llm.kneser_ney import perplexities, train
from fundsieve.plans.frames import stack
from fundsieve.plans.joins import broadcast_if_small, lookup_join, statistics_join
from fundsieve.plans.scratch import temporary_table

HOLDOUT_MODULUS = 5

# Score the corpus in sequential batches so that only one batch's lookups are on disk at a time.
_SCORING_PARTS = 2

# Round values up to multiples of 1 / _STEPS before computing quantiles to keep cardinality low.
_STEPS = 100

# Log perplexity is a per-word mean, so its noise scales with 1 / sqrt(n_words). From about this
# length on, the variance between documents dominates.
_NOISE_FLOOR_WORDS = 1_000

# Each threshold is shrunk towards a broader prior, weighted as this many additional documents.
# The widest prior allows three standard deviations of six nats per word.
_PRIOR_DOCUMENTS = 20
_MAX_THRESHOLD_WIDTH = 18.0


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled ``quality`` 1 and ``toxic`` 0. Null labels are untrusted."""
    trusted_ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    return docs.join(
        broadcast_if_small(trusted_ids, max_rows=1_000_000), "doc_id", "left_semi"
    )


def classify_by_perplexity(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995
) -> DataFrame:
    """Add ``perplexity``, ``max_perplexity`` and ``kept`` (``perplexity <= max_perplexity``).

    A Kneser-Ney trigram model is trained on 80% of the ``trusted`` documents. The other 20% is
    held out for calibration, split by text hash so that duplicates stay together. A document's
    score is its log perplexity minus the median for its ``lang``, divided by the noise at its
    length. Each language's threshold is the ``quantile`` of its scores. Both DataFrames must have
    a ``lang`` column.

    The fewer scores a language has, the more its threshold is shrunk towards the pooled threshold,
    which also applies to null and unseen languages. With no held-out scores, no threshold applies.
    A document without words has no perplexity and is not kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    spark = docs.sparkSession
    trusted = trusted.select("doc_id", "text", "lang")
    with eager_shuffle_cleanup(spark), temporary_table(spark, trusted) as examples:
        model = train(examples.filter(~is_held_out()))
        held_out = examples.filter(is_held_out())
        languages = held_out.select(document_key().alias("doc_key"), "lang")
        held_out_scores = store(
            languages.join(perplexities(model, held_out), "doc_key").drop("doc_key")
        )

    threshold_col = unique_column_name(docs, "_quantile")
    by_language, pooled = _limits(held_out_scores, quantile)
    centre, threshold = (
        coalesce(col(threshold_col)[field], lit(pooled[field])) for field in pooled
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        max_perplexity = exp(centre + threshold * _noise_scale(result["n_words"]))
        return {
            "perplexity": result["perplexity"],
            "max_perplexity": max_perplexity,
            "kept": coalesce(result["perplexity"] <= max_perplexity, lit(False)),
        }

    batch_id = pmod(document_key(), lit(_SCORING_PARTS))
    scores = stack(
        *(
            perplexities(model, docs.filter(batch_id == i))
            for i in range(_SCORING_PARTS)
        )
    )
    thresholds = broadcast_if_small(
        by_language.select("lang", struct(*pooled).alias(threshold_col))
    )
    with_thresholds = lookup_join(docs, thresholds, "lang").select(
        docs["*"], threshold_col
    )
    return annotate(with_thresholds, scores, build_output_columns).drop(threshold_col)


def is_held_out() -> Column:
    """Return whether a trusted document is held out of training for threshold calibration."""
    return pmod(xxhash64(text_or_empty()), lit(HOLDOUT_MODULUS)) == 0


def _limits(scores: DataFrame, quantile: float) -> tuple[DataFrame, dict[str, float]]:
    """Compute the log perplexity ``centre`` and score ``limit``, per ``lang`` and pooled."""

    def rounded_quantile(value: Column, fraction: float) -> Column:
        return percentile(ceil(value * _STEPS), lit(fraction)) / _STEPS

    def shrink(estimate: Column, prior: float, prior_weight: int) -> Column:
        return (count("*") * estimate + prior_weight * prior) / (
            count("*") + prior_weight
        )

    log_perplexity = log("perplexity")
    (default_centre,) = scores.agg(rounded_quantile(log_perplexity, quantile)).first()
    # Languages differ widely, so one without scores is centred on the pooled upper quantile.
    default_centre = math.inf if default_centre is None else default_centre
    centres = scores.groupBy("lang").agg(
        shrink(rounded_quantile(log_perplexity, 0.5), default_centre, 1).alias("centre")
    )
    with_centres = statistics_join(scores, centres, ["lang"])

    raw_threshold = rounded_quantile(
        (log_perplexity - col("centre")) / _noise_scale(col("n_words")), quantile
    )
    (pooled,) = with_centres.agg(
        shrink(or_zero(raw_threshold), _MAX_THRESHOLD_WIDTH, _PRIOR_DOCUMENTS)
    ).first()
    threshold = shrink(raw_threshold, pooled, _PRIOR_DOCUMENTS).alias("limit")
    return with_centres.groupBy("lang", "centre").agg(threshold), {
        "centre": default_centre,
        "limit": pooled,
    }


def _noise_scale(n_words: Column) -> Column:
    return sqrt(1 / n_words + 1 / _NOISE_FLOOR_WORDS)
