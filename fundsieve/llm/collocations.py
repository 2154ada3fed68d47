"""Collocation mining by marginalising the highest-order n-gram counts.

Each word starts one maximum-length sliding window, built with ``lead`` and padded at the end of its
text fragment. Only these windows are counted. Every occurrence of a shorter phrase is the prefix of
exactly one window, so a ``ROLLUP`` over the word columns yields the counts for all phrase lengths,
with the total word count at its coarsest level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    split,
    struct,
    when,
)

from fundsieve.llm.fragments import WORD_SEPARATOR_PATTERN, split_at_rare_bigrams
from fundsieve.llm.frames import small_arrow_batches, store, text_or_empty
from fundsieve.plans.joins import lookup_join
from fundsieve.plans.ordering import number_rows

UNKNOWN_LANGUAGE = "und"

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

_PADDING = ""


def mine_collocations(
    docs: DataFrame,
    longest: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int | None = 2000,
) -> DataFrame:
    """Return the ``top`` phrases (all if None) of two to ``longest`` words for each ``lang``.

    ``a`` is the count of the ``phrase``, at least ``min_count``, and ``n`` is the language's total
    word count. ``score`` is the minimum Dice coefficient over all two-way splits of the phrase, in
    millionths and rounded down. ``l`` and ``r`` are the counts of that split's left and right parts;
    ties go to the leftmost split. A phrase is dropped if a longer phrase containing it has at least
    ``nested_percent`` of its count. ``rank`` orders by score, then count, then the phrase's bytes.

    See :func:`phrase_counts` for the counting rules. Other columns of ``docs`` are dropped.
    """
    counts = store(phrase_counts(docs, longest, min_count))
    candidates = counts.filter("length > 1").withColumn("words", split("phrase", " "))
    is_subsumed = (
        _widen_count("longer_count") * 100 >= _widen_count("a") * nested_percent
    )
    collocations = (
        _score_weakest_splits(candidates, counts)
        .join(_max_superphrase_counts(candidates), ["phrase", "lang"], "left")
        .filter(isnull("longer_count") | ~is_subsumed)
        .drop("longer_count")
    )
    sort_keys = [desc("score"), desc("a"), "phrase"]
    ranked = number_rows(store(collocations), sort_keys, "rank", within=["lang"])
    if top is not None:
        ranked = ranked.filter(col("rank") <= top)
    word_totals = counts.filter("length = 0").selectExpr("lang", "count AS n")
    return lookup_join(ranked, word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_counts(docs: DataFrame, longest: int = 4, min_count: int = 30) -> DataFrame:
    """Count phrases of up to ``longest`` words that occur at least ``min_count`` times per ``lang``.

    Each row has the ``phrase``, its ``length`` and its exact ``count``, including overlapping
    occurrences. The empty phrase holds the total word count. Texts may have any length, only A-Z is
    lowercased, and phrases never span a line break or any of ``.,;:!?``. Null text is treated as
    empty and a null language becomes ``und``. Ids are ignored, so duplicate rows are counted each
    time. Empty input produces empty output.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("phrases need at least two words and one occurrence")
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    columns = [f"word{i}" for i in range(longest)]
    with small_arrow_batches(docs.sparkSession):
        windows = _explode_word_windows(
            store(split_at_rare_bigrams(texts, min_count)), columns
        )

    # Concatenate each window into one string, which shuffles less data than one column per word.
    total_count = F.sum("count").alias("count")
    window_key = concat_ws(" ", *columns).alias("window")
    window_counts = store(windows.groupBy("lang", window_key).agg(total_count))
    word_exprs = {name: col("words")[i] for i, name in enumerate(columns)}
    prefix = array_compact(array(*columns))
    return (
        window_counts.withColumn("words", split("window", " "))
        .withColumns(word_exprs)
        .rollup("lang", *columns)
        .agg(total_count)
        .filter(isnotnull("lang") & (col("count") >= min_count))
        .filter(~coalesce(*reversed(columns)).eqNullSafe(_PADDING))
        .select("lang", array_join(prefix, " "), F.size(prefix), "count")
        .toDF("lang", "phrase", "length", "count")
    )


def _explode_word_windows(fragments: DataFrame, columns: list[str]) -> DataFrame:
    """Explode fragments to one row per word, with that word and those after it in ``columns``."""
    window_spec = Window.partitionBy("key", "number").orderBy("place")
    leads = (
        lead("word", offset, _PADDING).over(window_spec)
        for offset in range(1, len(columns))
    )
    words = posexplode(split("fragment", WORD_SEPARATOR_PATTERN)).alias("place", "word")
    # Repartition before exploding to shuffle whole fragments rather than individual words.
    return (
        fragments.withColumn("key", F.hash("lang", "fragment"))
        .repartition("key")
        .withColumn("number", monotonically_increasing_id())
        .select("key", "number", "lang", "count", words)
        .select("lang", "count", "word", *leads)
        .toDF("lang", "count", *columns)
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum split ``score`` and the counts of that split's two parts."""
    split_pos, length = col("cut"), col("length")
    sides = array(
        _subphrase(lit(1), split_pos), _subphrase(split_pos + 1, length - split_pos)
    )
    parts = candidates.withColumn("cut", explode(sequence(lit(1), length - 1))).select(
        "lang",
        "phrase",
        col("count").alias("a"),
        split_pos,
        posexplode(sides).alias("side", "part"),
    )
    part_counts = lookup_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["part", "lang"]
    )
    left_count, right_count = (
        F.max(when(col("side") == side, col("count"))) for side in (0, 1)
    )
    score = call_function(
        "div",
        _widen_count("a") * (2 * MAX_SCORE),
        _widen_count("l") + _widen_count("r"),
    )
    return (
        part_counts.repartition("phrase", "lang")
        .groupBy("phrase", "lang", "a", "cut")
        .agg(left_count.alias("l"), right_count.alias("r"))
        .groupBy("phrase", "lang", "a")
        .agg(F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("phrase", "lang", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return each nested phrase with the maximum count of the longer candidates containing it."""
    size, length = col("size"), col("length")
    return (
        candidates.filter(length > 2)
        .withColumn("size", explode(sequence(lit(2), length - 1)))
        .withColumn("start", explode(sequence(lit(1), length - size + 1)))
        .groupBy(_subphrase(col("start"), size).alias("phrase"), "lang")
        .agg(F.max("count").alias("longer_count"))
    )


def _subphrase(start: Column, size: Column) -> Column:
    return array_join(F.slice("words", start, size), " ")


def _widen_count(count: str) -> Column:
    """Cast a count column to decimal to avoid 64-bit overflow when multiplying."""
    return col(count).cast("decimal(20,0)")
