"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a minimal sequence of lines that qualifies as a run by line count or word count. The
minimum line hash in each window is selected as a fingerprint. Every run contains a full window, so
duplicate runs are guaranteed to share a fingerprint. Only fingerprints that occur more than once
are extended to the surrounding lines and compared.

All document processing uses built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundsieve.llm.frames import (
    WHITE_SPACE,
    annotate,
    hint_shuffle_hash,
    select_keyed_texts,
    let,
    store,
)
from fundsieve.plans.joins import lookup_join

_TRIM_CHARS = " \t\v\f\r"

# Kana and Han characters are written without spaces. Two of them count as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = f"[^{WHITE_SPACE}{_CJK_RANGES}]+|[{_CJK_RANGES}]{{1,2}}"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, min_words: int = 6
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence.

    A run has at least ``min_run`` lines or at least ``min_words`` words, so it may be a single
    line. Text below both thresholds, such as a heading or "Thank you.", repeats by chance.

    Occurrences are ordered by document id, then line number. Duplicates are detected on the
    original input, so the first occurrence is retained. Lines are trimmed before comparison. Blank
    lines neither count towards a run nor interrupt it, and are removed only from inside one.

    Adds ``n_removed_lines``. Null texts and texts without duplicates are returned unchanged.
    Documents with a null id are excluded from comparison, and duplicate rows count as one document.
    """
    if min_run < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    texts = select_keyed_texts(docs).filter(isnotnull("doc_id"))
    fingerprints = store(winnow_fingerprints(texts, min_run, min_words))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = lookup_join(
        fingerprints,
        hint_shuffle_hash(duplicate_fingerprints),
        "fingerprint",
        "left_semi",
    )

    # Compare each occurrence only with the first, producing one row per occurrence, not per pair.
    runs = store(_extend_matches(matches, min_run, min_words))
    position = struct("doc_id", "doc_key", "first_line")
    run_positions = runs.groupBy("run").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    repeated_runs = run_positions.filter(col("first") < col("last")).select(
        "run", "first"
    )
    duplicates = lookup_join(
        runs, hint_shuffle_hash(repeated_runs), "run", "inner"
    ).filter(position > col("first"))
    lines_to_remove = array_distinct(
        flatten(collect_set(sequence("first_line", "last_line")))
    )
    removals = duplicates.groupBy("doc_id", "doc_key").agg(
        lines_to_remove.alias("lines")
    )
    return annotate(docs, store(removals), _remove_duplicate_lines)


def winnow_fingerprints(texts: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return one row per line whose hash is a window minimum, with that hash as ``fingerprint``.

    ``around`` holds the lines a match can extend to, and ``above`` counts those preceding the line.
    Backward extension stops at a line that is a run by itself, whose own match covers the rest.
    """
    lines = col("lines")
    widths = col("widths")
    offsets = range(min_run)

    def get_word_count(index: Column) -> Column:
        return get(lines, index)["words"]

    def get_window_width(_: Column, start: Column) -> Column:
        *prefix_sums, total_words = accumulate(
            get_word_count(start + offset) for offset in offsets
        )
        candidate_widths = (
            when(n_words >= min_words, width)
            for width, n_words in enumerate(prefix_sums, 1)
        )
        return coalesce(*candidate_widths, when(total_words.isNotNull(), min_run))

    def find_rightmost_min(width: Column, start: Column) -> Column:
        def build_sort_key(offset: int) -> Column:
            return when(
                width > offset, array(lines[start + offset]["hash"], -(start + offset))
            )

        contains_shorter_run = get(widths, start + 1) < width
        min_index = -array_min(array(*map(build_sort_key, offsets)))[1].cast("int")
        return (
            when(width == 1, start)
            .when(contains_shorter_run, None)
            .otherwise(min_index)
        )

    def build_fingerprint(line_index: Column) -> Column:
        short_flags = (
            get_word_count(line_index - offset - 1) < min_words
            for offset in offsets[:-1]
        )
        stop_offsets = (
            when(~is_short.eqNullSafe(True), offset)
            for offset, is_short in enumerate(short_flags)
        )
        n_preceding = coalesce(*stop_offsets, lit(min_run - 1))
        context_indices = sequence(
            line_index - n_preceding,
            least(line_index + _max_run_length(min_run), size(lines)) - 1,
        )
        context_lines = transform(context_indices, lambda index: lines[index])
        fingerprint = lines[line_index]["hash"].alias("fingerprint")
        return struct(
            fingerprint, n_preceding.alias("above"), context_lines.alias("around")
        )

    # Wrap each step in a generator so the optimizer cannot inline it into the next step's loop.
    def prevent_inlining(value: Column) -> Column:
        return explode(array(value))

    min_indices = array_distinct(array_compact(transform(widths, find_rightmost_min)))
    return (
        texts.withColumn(
            "lines", prevent_inlining(_line_features(col("text"), min_words))
        )
        .withColumn("widths", prevent_inlining(transform(lines, get_window_width)))
        .select("doc_id", "doc_key", inline(transform(min_indices, build_fingerprint)))
    )


def _line_features(text: Column, min_words: int) -> Column:
    """Return ``number``, ``hash`` and ``words`` (capped at ``min_words``) per non-blank line."""

    # Trimming by a character set scans the whole line, so skip it when there is nothing to trim.
    def trim_line(line: Column) -> Column:
        is_padded = reduce(
            or_, map(line.endswith, _TRIM_CHARS), F.ascii(line) <= ord(" ")
        )
        return when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line)

    def build_features(line: Column, line_number: Column) -> Column:
        has_min_words = line.rlike(
            f"^(?:[{WHITE_SPACE}]*+(?>{_WORD_PATTERN})){{{min_words}}}"
        )
        n_words = when(has_min_words, min_words).otherwise(
            regexp_count(line, lit(_WORD_PATTERN))
        )
        fields = (
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            n_words.alias("words"),
        )
        return when(line != "", struct(*fields))

    return array_compact(
        transform(transform(split(text, "\n"), trim_line), build_features)
    )


def _extend_matches(matches: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Extend each match in both directions to all runs of up to :func:`_max_run_length` lines."""
    top = col("top")
    bottom = col("bottom")
    run = col("lines")
    max_bottom = least(top + _max_run_length(min_run), size("around")) - 1
    n_words = sum(
        coalesce(get(run, offset)["words"], lit(0)) for offset in range(min_run)
    )
    return (
        matches.withColumn("top", explode(sequence(lit(0), "above")))
        .withColumn("bottom", explode(sequence("above", max_bottom)))
        .withColumn("lines", F.slice("around", top + 1, bottom - top + 1))
        .filter((size(run) >= min_run) | (n_words >= min_words))
        .select(
            md5(array_join(run["hash"].cast("array<string>"), " ")).alias("run"),
            "doc_id",
            "doc_key",
            col("around")[top]["number"].alias("first_line"),
            col("around")[bottom]["number"].alias("last_line"),
        )
    )


def _max_run_length(min_run: int) -> int:
    """Return the maximum run length to compare. Longer duplicates match as overlapping runs."""
    return max(min_run, 2)


def _remove_duplicate_lines(found: Column) -> dict[str, Column]:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), found["lines"]
        )
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    deduplicated_text = let(split("text", "\n"), join_retained_lines)
    return {
        "text": when(found.isNull(), col("text")).otherwise(deduplicated_text),
        "n_removed_lines": coalesce(array_size(found["lines"]), lit(0)).cast("long"),
    }
