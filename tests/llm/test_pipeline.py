"""Test the pipeline end to end on a corpus with one injected test case per stage."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fundsieve.llm.frames import store
from tests.llm.corpus import TextGenerator, documents, collect_by_doc_id
from tests.llm.test_tokens import reference_token_ids


def test_pipeline_applies_every_stage(spark, tmp_path):
    generator = TextGenerator()
    clean = [generator.prose(10) for _ in range(150)]
    benchmark_text = generator.phrase(30)
    suffix = generator.prose()
    injected = {
        "junk": "### ".join(generator.words(150)),
        "copy": clean[0],
        "near copy": generator.edited(clean[1].replace("\n", " "), 1),
        "leak": f"{generator.prose()} {benchmark_text}",
        "shared lines": f"{clean[2]}\n{suffix}",
    }
    tables = {
        "documents": documents(spark, [*clean, *injected.values()]),
        "labels": spark.range(120).selectExpr(
            "id AS doc_id", "1 AS quality", "0 AS toxic"
        ),
        "benchmark": spark.createDataFrame([(1, benchmark_text)], ["item_id", "text"]),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    stream = np.frombuffer(b"".join(piece["ids"] for piece in pieces), "<u4")
    assert {piece["doc_id"] for piece in pieces} == {*range(150), 154}
    assert stream.tolist() == [
        token for ids in reference_token_ids([*clean, suffix]) for token in (*ids, 2)
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, "abcd").write.parquet(str(tmp_path / "documents.parquet"))
    temp_files = []

    def first_stage(_, docs, __):
        materialized = store(docs.filter("doc_id > 0"))
        temp_files.append(Path(materialized.inputFiles()[0].removeprefix("file:")))
        return materialized

    def run_with_filter(condition):
        stages = [
            ("first", first_stage),
            ("second", lambda _, docs, __: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    with pytest.raises(Exception, match="stopped while writing"):
        run_with_filter("assert_true(doc_id < 3, 'stopped while writing') IS NULL")
    assert [
        row["text"] for row in collect_by_doc_id(run_with_filter("doc_id < 3"))
    ] == ["b", "c"]
    assert [file.exists() for file in temp_files] == [False]


def test_n_chars_is_recomputed_for_shortened_text(spark):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc\néé"]).withColumn("n_chars", lit(99))
    rows = collect_by_doc_id(corpus_pipeline.drop_repeated_lines(spark, docs, ""))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        ("a\nb\nc", 99),
        ("éé", 2),
    ]
