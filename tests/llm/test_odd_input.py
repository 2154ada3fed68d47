"""Test all operators and stages on nulls, duplicates, long texts, column conflicts and empty input."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from fundsieve.llm.decontamination import mark_contaminated
from fundsieve.llm.line_dedup import remove_repeated_lines
from fundsieve.llm.near_duplicates import mark_near_duplicates
from fundsieve.llm.pii import replace_personal_data
from fundsieve.llm.quality_classifier import classify_by_perplexity
from fundsieve.llm.quality_rules import judge_by_rules
from fundsieve.llm.substring_dedup import remove_repeated_passages
from fundsieve.llm.token_counts import count_tokens
from tests.comparison import get_physical_plan
from tests.llm.corpus import TextGenerator

_text_generator = TextGenerator()
TEXT = _text_generator.prose()
OTHER = _text_generator.prose()
LONG = _text_generator.prose(6000) + " " + "x" * 50_000
ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \n\t", "en"),
    (4, LONG, "en"),
    (5, TEXT, "en"),
    (5, TEXT, "en"),
    (6, TEXT, None),
    (None, TEXT, "en"),
    (-(2**62), OTHER, "xx"),
    (None, None, None),
]
CONFLICTING_COLUMNS = (
    "doc_key",
    "_key",
    "_finding",
    "_quantile",
    "row",
    "words",
    "lines",
    "count",
    "a.b",
)

# Name -> (operator, output column to check, expected truthiness for each row in ROWS).
OPERATORS = {
    "rules": (judge_by_rules, "base_failed", [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]),
    "surrogates": (
        lambda docs: replace_personal_data(docs, "key"),
        "n_replaced",
        [0] * 10,
    ),
    "near_duplicates": (mark_near_duplicates, "kept", [1, 1, 1, 1, 1, 1, 0, 1, 1, 1]),
    "lines": (remove_repeated_lines, "n_removed_lines", [0, 0, 0, 0, 0, 0, 1, 0, 0, 0]),
    "perplexity": (
        lambda docs: classify_by_perplexity(docs, docs),
        "kept",
        [0, 0, 0, 1, 1, 1, 1, 1, 1, 0],
    ),
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 0, 0, 0, 0, 1, 0, 0, 0]),
    "tokens": (count_tokens, "n_tokens", [0, 0, 0, 1, 1, 1, 1, 1, 1, 0]),
    "leaks": (
        lambda docs: mark_contaminated(
            docs, docs.filter("doc_id = 5").selectExpr("1 AS item_id", "text")
        ),
        "contaminated",
        [0, 0, 0, 0, 1, 1, 1, 1, 0, 0],
    ),
}

# Indices into ROWS that each pipeline stage should drop.
EXPECTED_DROPPED_ROWS = {
    "quality_classifier": [0, 1, 2, 9],
    "line_dedup": [6],
    "near_dedup": [6],
    "decontamination": [],
    "packing": [],
}


@pytest.fixture(scope="module")
def docs(spark):
    extra_fields = ", ".join(
        f"`{name}` int" for name in ("number", "kept", *CONFLICTING_COLUMNS)
    )
    rows = [
        (*row, *[index] * (2 + len(CONFLICTING_COLUMNS)))
        for index, row in enumerate(ROWS)
    ]
    schema = f"doc_id long, text string, lang string, {extra_fields}"
    return spark.createDataFrame(rows, schema).coalesce(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_row(docs, name):
    operator, column, expected = OPERATORS[name]
    result = operator(docs)
    rows = sorted(result.collect(), key=lambda row: row["number"])
    assert [bool(row[column]) for row in rows] == [*map(bool, expected)]
    assert all(
        row[extra_col] == row["number"]
        for row in rows
        for extra_col in CONFLICTING_COLUMNS
    )
    assert result.columns[: len(docs.columns)] == docs.columns
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(result))

    empty_result = operator(docs.limit(0))
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_drops_only_expected_rows(spark, data_root, docs, name, stage):
    data_dir = str(data_root / "sf0.001")
    result = stage(spark, docs, data_dir)
    expected = [
        row
        for row in docs.collect()
        if row["number"] not in EXPECTED_DROPPED_ROWS[name]
    ]
    if name == "packing":
        result, expected = result.filter("start = 0").select("doc_id"), [
            row[:1] for row in expected
        ]
    else:
        assert result.dtypes == docs.dtypes
    assert Counter(result.collect()) == Counter(expected)
    assert stage(spark, docs.limit(0), data_dir).collect() == []
