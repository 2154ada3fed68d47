"""Repair the structure of chat conversations using minimum-cost edits.

Spark sorts the turns, detects faults and encodes each conversation as a string of role and fault
symbols. Each task compresses thousands of these strings into one grammar and solves them as a batch
(:mod:`fundsieve.llm.turn_edits`). The texts bypass the solver and are joined to the edits afterwards.

Conversations are split into bounded-length segments to distribute very large ones across tasks.
Only the segments' transfer matrices are grouped, to resolve the state at each segment boundary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    unhex,
    upper,
    when,
)

from fundsieve.llm.arrays import iter_chunks
from fundsieve.llm.frames import (
    WHITE_SPACE,
    WORD_PATTERN,
    hint_shuffle_hash,
    store,
    text_or_empty,
)
from fundsieve.llm.packets import Batches
from fundsieve.llm.turn_edits import (
    ANSWERED,
    DOOMED,
    END,
    OPENING,
    OTHER_ROLE,
    ROLES,
    STATES,
    EditCosts,
    EditGrammar,
    TransferMatrix,
    find_boundary_states,
)
from fundsieve.plans.frames import stack

SEGMENT_TURNS = 4096
FAULT_TYPES = ("blank", "duplicate", "truncated")

_MAX_GRAMMAR_TURNS = 2**17
_DIGEST_BATCH_SIZE = 2**13

# Range partitioning samples its keys, so limit the length of the text prefix in each key.
_RANGE_KEY_CHARACTERS = 32


class RepairResult(NamedTuple):
    """The report and repaired turns returned by :func:`repair_conversations`.

    ``report`` has one row per ``conv_id`` with counts of ``gaps`` (turn numbers missing between the
    minimum and maximum), of ``blank``, ``duplicate`` and ``truncated`` rows and of ``illegal``
    adjacent role pairs, plus the total edit ``cost`` and the sequence of edit codes (``audit``).

    ``turns`` holds the repaired conversations: ``conv_id``, ``turn`` (consecutive from 0), ``role``,
    ``text``, the ``edit`` code and ``source_turn``, which is null for inserted rows.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> RepairResult:
    """Edit each conversation into an optional system turn plus user-assistant pairs, or empty it.

    ``turns`` needs the integer columns ``conv_id`` and ``turn``, plus ``role`` and ``text``; other
    columns are ignored. Rows are ordered by turn, role and text, nulls first. Roles are identified
    by their first letter. Each row gets only the first fault that applies: blank if it has no words,
    duplicate if an earlier row has the same role and text, truncated unless it ends in one of ``.!?``.

    Each row is kept (K), reassigned to the expected role (R) or deleted (D), and empty turns may be
    inserted (I). Blank and duplicate rows are always deleted. Ties between minimum-cost edit
    sequences are broken alphabetically.

    Null text is blank, a null role is never valid, and rows with a null id form one conversation.
    Repeated rows count as duplicates. Texts and conversations may have any length, and empty input
    produces empty output. ``segment_turns`` limits per-task memory without affecting the result.
    """
    if (
        min(costs.rerole, costs.delete, costs.insert, segment_turns) < 1
        or costs.truncated < 0
    ):
        raise ValueError(
            "every edit must cost something, and a segment must hold a turn"
        )
    indexed_turns = store(_assign_positions(turns))
    segments = store(_build_segments(indexed_turns, segment_turns))
    edits = store(_compute_edits(segments, costs))
    report = _build_report(
        indexed_turns, segments.join(edits.drop("conv_id"), "segment")
    )
    return RepairResult(report, _apply_edits(indexed_turns, edits))


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of each ``conv_id``'s ``role:text`` lines, ordered by ``turn``.

    Roles and texts must not be null. Hashing is sequential, so each conversation is streamed through
    a single task, which holds only one batch in memory at a time.
    """

    def iter_digests(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, lines in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256(next(lines)[1])
            for _, line in lines:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def iter_digest_batches(batches: Batches) -> Batches:
        digests = iter_digests(batches)
        schema = pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
        while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .select(
            "conv_id", concat("role", lit(":"), "text").cast("binary").alias("line")
        )
        .mapInArrow(iter_digest_batches, "conv_id long, sha256 string")
    )


def _assign_positions(turns: DataFrame) -> DataFrame:
    """Sort turns and add ``place`` (consecutive within a partition), a text hash and text flags."""
    column_types = {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    }
    typed_turns = turns.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )
    text = text_or_empty()
    return (
        typed_turns.repartitionByRange(
            "conv_id", "turn", "role", text.substr(1, _RANGE_KEY_CHARACTERS)
        )
        .sortWithinPartitions(*typed_turns.columns)
        .withColumns(
            {
                "place": monotonically_increasing_id(),
                "content": unhex(sha2(text, 256)),
                "has_word": text.rlike(WORD_PATTERN),
                "is_finished": text.rlike(rf"[.!?][{WHITE_SPACE}]*+\z"),
            }
        )
    )


def _build_segments(indexed_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group turns into segments keyed by their first ``place``, with symbols and fault counts."""
    first_seen = indexed_turns.groupBy("conv_id", "role", "content").agg(
        F.min("place").alias("first")
    )
    joined = indexed_turns.join(
        hint_shuffle_hash(first_seen.select("first")),
        col("place") == col("first"),
        "left",
    )

    blank, duplicate, truncated = FAULT_TYPES
    fault = (
        when(~col("has_word"), blank)
        .when(isnull("first"), duplicate)
        .when(~col("is_finished"), truncated)
    )
    first_char = col("role").substr(1, 1)
    role_code = when(first_char.isin(*ROLES), first_char).otherwise(OTHER_ROLE)
    symbol = when(fault.isNull(), role_code).when(fault == truncated, upper(role_code))
    block = call_function("div", col("place"), lit(segment_turns)).alias("block")
    return joined.groupBy("conv_id", block).agg(
        F.min("place").alias("segment"),
        _concat_ordered(symbol.otherwise(DOOMED), by="place").alias("symbols"),
        _concat_ordered(role_code, by="place").alias("initials"),
        *(count_if(fault == name).alias(name) for name in FAULT_TYPES),
    )


def _compute_edits(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the edit ``cost`` and ``steps`` for each ``segment``."""

    def solve_segments(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, _MAX_GRAMMAR_TURNS):
            sequences, start_states, end_states = (
                chunk[name].to_pylist() for name in ("text", "start", "end")
            )
            cost, steps = zip(
                *map(
                    EditGrammar(sequences, costs).edits,
                    sequences,
                    start_states,
                    end_states,
                )
            )
            keys = {name: chunk[name] for name in ("conv_id", "segment")}
            yield pa.record_batch({**keys, "cost": cost, "steps": steps})

    last_segments = segments.groupBy("conv_id").agg(
        F.max("segment").alias("segment"), (count("*") == 1).alias("is_whole")
    )
    end_marker = when(isnotnull("is_whole"), END).otherwise("")
    encoded_segments = store(
        segments.join(
            hint_shuffle_hash(last_segments.drop("conv_id")), "segment", "left"
        ).select(
            "conv_id",
            "segment",
            "is_whole",
            concat("symbols", end_marker).alias("text"),
        )
    )
    boundary_states = _compute_boundary_states(
        encoded_segments.filter("is_whole IS NOT TRUE"), costs
    )
    return (
        encoded_segments.join(hint_shuffle_hash(boundary_states), "segment", "left")
        .fillna({"start": OPENING, "end": ANSWERED})
        .mapInArrow(
            solve_segments, "conv_id long, segment long, cost long, steps string"
        )
    )


def _compute_boundary_states(
    encoded_segments: DataFrame, costs: EditCosts
) -> DataFrame:
    """Compute each segment's ``start`` and ``end`` state for multi-segment conversations."""

    def compute_transfer_matrices(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, _MAX_GRAMMAR_TURNS):
            sequences = chunk["text"].to_pylist()
            grammar = EditGrammar(sequences, costs)
            matrices = pa.array(
                [np.ravel(grammar.transfer(sequence)) for sequence in sequences]
            )
            yield chunk.select(["conv_id", "segment"]).append_column(
                "transfer", matrices
            )

    def resolve_states(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("segment")
        flat_values = segments["transfer"].combine_chunks().flatten().to_numpy()
        matrices = flat_values.reshape(len(segments), -1, len(STATES), len(STATES))
        states = find_boundary_states([TransferMatrix(*pair) for pair in matrices])
        return pa.table(
            {"segment": segments["segment"], "start": states[:-1], "end": states[1:]}
        )

    return (
        encoded_segments.mapInArrow(
            compute_transfer_matrices,
            "conv_id long, segment long, transfer array<long>",
        )
        .groupBy("conv_id")
        .applyInArrow(resolve_states, "segment long, start long, end long")
    )


def _build_report(indexed_turns: DataFrame, segments: DataFrame) -> DataFrame:
    def count_valid_pairs(role_codes: Column) -> Column:
        return regexp_count(role_codes, lit("(?=su|ua|au)"))

    role_codes = col("initials")
    boundary_roles = concat(
        role_codes.substr(1, 1), lit(DOOMED), role_codes.substr(-1, 1)
    )
    num_valid = F.sum(count_valid_pairs(role_codes)) + count_valid_pairs(
        _concat_ordered(boundary_roles, by="segment")
    )
    turn_span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
    return (
        stack(segments, indexed_turns.select("conv_id", "turn").distinct())
        .groupBy("conv_id")
        .agg(
            coalesce(turn_span - count("turn"), lit(0)).try_cast("long").alias("gaps"),
            *(F.sum(name).alias(name) for name in FAULT_TYPES),
            (F.sum(length(role_codes)) - 1 - num_valid).alias("illegal"),
            F.sum("cost").alias("cost"),
            _concat_ordered(regexp_replace("steps", "[^A-Z]", ""), by="segment").alias(
                "audit"
            ),
        )
    )


def _apply_edits(indexed_turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits and renumber the turns. Inserted turns are exploded from an adjacent row."""
    output_count = regexp_count("steps", lit("[KRI]"))
    segment_sizes = edits.select("conv_id", "segment", output_count.alias("size"))
    offset = F.sum("size").over(Window.partitionBy("conv_id").orderBy("segment")) - col(
        "size"
    )

    steps_by_row = regexp_extract_all("steps", lit(r"(?:I.)*[KRD].(?:(?:I.)+\z)?"), 0)
    running_count = F.sum(output_count).over(
        Window.partitionBy("segment").orderBy("row")
    )
    row_edits = (
        edits.join(
            hint_shuffle_hash(segment_sizes.select("segment", offset.alias("before"))),
            "segment",
        )
        .select("segment", "before", posexplode(steps_by_row).alias("row", "steps"))
        .select(
            (col("segment") + col("row")).alias("place"),
            (col("before") + running_count - output_count).alias("before"),
            regexp_extract_all("steps", lit("[KRI]."), 0).alias("steps"),
        )
    )
    edit_code = col("step").substr(1, 1)
    expected_role = when(col("step").endswith("u"), "user").otherwise("assistant")
    return (
        indexed_turns.join(hint_shuffle_hash(row_edits), "place")
        .select("*", posexplode("steps").alias("number", "step"))
        .select(
            "conv_id",
            (col("before") + col("number")).alias("turn"),
            when(edit_code == "K", col("role")).otherwise(expected_role).alias("role"),
            when(edit_code == "I", "").otherwise(col("text")).alias("text"),
            edit_code.alias("edit"),
            when(edit_code != "I", indexed_turns["turn"]).alias("source_turn"),
        )
    )


def _concat_ordered(text: Column, by: str) -> Column:
    """Concatenate ``text`` per group, ordered by column ``by``, skipping rows where ``by`` is null."""
    parts = collect_list(when(isnotnull(by), struct(by, text.alias("text"))))
    return array_join(sort_array(parts)["text"], "")
