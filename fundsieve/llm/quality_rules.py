"""Classify document quality with weak supervision.

Each heuristic rule votes good, votes bad or abstains. Rule accuracies are learned without labels,
by expectation-maximisation over the agreement between rules (Dawid and Skene, 1979). A document is
then classified by its posterior probability of being good, so that a single bad vote from an
unreliable rule does not remove it.

All document processing uses built-in Spark functions.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fundsieve.llm.frames import (
    WORD_PATTERN,
    annotate,
    document_key,
    let,
    store,
    text_or_empty,
    split_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words of each language supported by the stop-word rule.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to a in is that for it as was with be by on not are this from",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
}
_SENTENCE_TERMINATORS = '.!?…。"”»'

# Pseudo-count per class, added to smooth each rule's accuracy estimates.
_PRIOR_VOTES = 4
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = 0.95, 0.5
_TOLERANCE = 1e-6
# EM is assumed to be oscillating once the cumulative posterior change per document exceeds this.
_MAX_PARAMETER_SHIFT = 100


class Rule(NamedTuple):
    """SQL predicates on a document's metrics. The rule abstains when neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote on each document."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols < 0.05 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule("marked_words", "n_marks < 0.35 * n_words", "n_marks > 0.5 * n_words"),
    Rule(
        "stacked_marks", "n_long_marks < 0.1 * n_words", "n_long_marks > 0.3 * n_words"
    ),
    Rule(
        "repeated_words",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines + 1 < 0.3 * n_lines",
        "n_dup_lines > 0.5 * n_lines",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.6 * n_lines",
        "n_ended_lines < 0.1 * n_lines",
    ),
    Rule("stop_words", "n_stop_words >= 3", "n_stop_words = 0 AND n_words >= 20"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2.5 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_words >= 20 AND n_distinct_words > pow(n_words, 0.75)",
        "n_words >= 20 AND n_distinct_words < pow(n_words, 0.6)",
    ),
)


class LabelModel(NamedTuple):
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self, rule_index: int) -> dict[int, float]:
        """Return a rule's log-odds weight per vote, clamped so none favours the opposite class."""
        on_good = self.on_good[rule_index]
        on_bad = self.on_bad[rule_index]
        return {
            GOOD: max(math.log(on_good / (1 - on_bad)), 0.0),
            ABSTAIN: 0.0,
            BAD: min(math.log((1 - on_good) / on_bad), 0.0),
        }

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        likelihood_ratio = math.exp(
            -sum(self.evidence(i)[vote] for i, vote in enumerate(votes))
        )
        return self.good_share / (
            self.good_share + (1 - self.good_share) * likelihood_ratio
        )

    def posterior_column(self, votes: Column) -> Column:
        """Compute :meth:`posterior` for a column of vote arrays."""
        weights = [
            lit([self.evidence(i)[vote] for vote in (BAD, ABSTAIN, GOOD)])[
                votes[i] - BAD
            ]
            for i in range(len(self.on_good))
        ]
        likelihood_ratio = exp(-reduce(add, weights))
        return self.good_share / (
            self.good_share + (1 - self.good_share) * likelihood_ratio
        )


def judge_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Add the :data:`METRICS`, ``base_failed``, ``kept``, ``quality_probability``, ``objections``.

    A document fails outright if it has fewer than 20 words (including null and empty text) or over
    30 percent of its words in repeated n-grams. Any other document is kept if its probability of
    being good is at least ``min_probability``. ``objections`` lists the rules that voted bad. The
    stop-word rule abstains unless a ``lang`` column holds a supported language. Duplicate rows are
    counted once.
    """
    votes = array(*(rule.vote() for rule in rules))
    with_votes = store(
        compute_document_metrics(docs)
        .dropDuplicates(["doc_id", "doc_key"])
        .withColumn("votes", votes)
    )
    # This collects at most 3 ** len(rules) vote patterns, regardless of corpus size.
    pattern_counts = {
        tuple(row[0]): row[1] for row in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    rule_names = lit([rule.name for rule in rules])

    def build_output_columns(result: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * result["n_repeat_words"] > MAX_REPEAT_PERCENT * result["n_words"]
        )
        base_failed = (result["n_words"] < MIN_WORDS) | is_repetitive
        probability = model.posterior_column(result["votes"])
        return {
            **{name: result[name] for name in METRICS},
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "quality_probability": probability,
            "objections": F.filter(rule_names, lambda _, i: result["votes"][i] == BAD),
        }

    return annotate(docs, with_votes, build_output_columns)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Estimate rule accuracies from the document count of each vote pattern.

    Posteriors are initialised as good for no bad votes, uncertain for one and bad for more, which
    also determines which latent class is the good one. Raises ``RuntimeError`` if the estimates
    do not converge.
    """
    pattern_counts, n_docs = dict(sorted(pattern_counts.items())), sum(
        pattern_counts.values()
    )
    posteriors = {votes: 0.7 ** votes.count(BAD) ** 2 for votes in pattern_counts}
    total_shift = 0.0
    while total_shift <= _MAX_PARAMETER_SHIFT * n_docs:
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (n_docs + 2),
            tuple(
                _estimate_accuracy(good_counts, i, GOOD, _PRIOR_ON_GOOD)
                for i in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(bad_counts, i, BAD, _PRIOR_ON_BAD)
                for i in range(n_rules)
            ),
        )
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        shift = sum(
            n * abs(posteriors[votes] - previous[votes])
            for votes, n in pattern_counts.items()
        )
        if shift <= _TOLERANCE * n_docs:
            return model
        total_shift += shift
    raise RuntimeError(
        "the rules' accuracies do not settle; check for rules that mirror others"
    )


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``doc_key`` with the metrics available to rules.

    ``n_marks`` counts runs of punctuation, and ``n_long_marks`` those of two or more characters.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    language = col("lang").cast("string") if "lang" in docs.columns else lit("")
    stop_words = lit(sorted(set(" ".join(STOP_WORDS.values()).split())))
    punctuation_runs = regexp_extract_all(
        text_or_empty(), lit(f"[{re.escape(string.punctuation)}]+"), 0
    )

    def ends_sentence(line: Column) -> Column:
        return right(btrim(line, lit(" \t\r")), lit(1)).isin(*_SENTENCE_TERMINATORS)

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_chars(text, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_ended_lines": size(F.filter(lines, ends_sentence)),
        "n_capitals": _count_chars(text, r"\p{Lu}"),
        "n_marks": size("marks"),
        "n_long_marks": size(F.filter("marks", lambda run: octet_length(run) > 1)),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": when(col("is_known"), size(array_intersect(words, stop_words))),
    }
    return docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        language.isin(*STOP_WORDS).alias("is_known"),
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
        punctuation_runs.alias("marks"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).select(
        "doc_id",
        "doc_key",
        *(n.cast("long").alias(name) for name, n in metrics.items()),
    )


def _estimate_accuracy(
    weights: Mapping[tuple[int, ...], float], rule_index: int, label: int, prior: float
) -> float:
    total_votes = sum(
        weight for votes, weight in weights.items() if votes[rule_index] != ABSTAIN
    )
    correct_votes = sum(
        weight for votes, weight in weights.items() if votes[rule_index] == label
    )
    return (correct_votes + _PRIOR_VOTES * prior) / (total_votes + _PRIOR_VOTES)


def _count_chars(text: Column, character_class: str) -> Column:
    return length(
        array_join(regexp_extract_all(text, lit(f"{character_class}+"), 0), "")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are compared by hash first, and only those with matching hashes are compared by text.
    """

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _filter_duplicate_starts(
            sequence(lit(0), size(hashes) - 1), lambda i: hashes[i]
        )
        duplicates = sort_array(_filter_duplicate_starts(candidates, ngram_at))
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(duplicates, count_covered_words),
        )

    n_ngrams = size(words) - REPEAT_WINDOW + 1
    ngrams = arrays_zip(
        *(F.slice(words, offset + 1, n_ngrams) for offset in range(REPEAT_WINDOW))
    )
    hashes = transform(ngrams, lambda ngram: F.hash(ngram))
    return coalesce(when(n_ngrams > 1, let(hashes, count_from_hashes)), lit(0))


def _filter_duplicate_starts(starts: Column, key: Callable[[Column], Column]) -> Column:
    """Return the start positions whose key occurs more than once."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (entry["key"] == prev_entry["key"]) | (
                entry["key"] == next_entry["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = transform(
        starts, lambda pos: struct(key(pos).alias("key"), pos.alias("start"))
    )
    return let(sort_array(entries), find_duplicates)
