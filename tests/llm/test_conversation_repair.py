"""Tests for conversation repair against an exhaustive edit search. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from fundsieve.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from fundsieve.llm.re_pair import re_pair
from fundsieve.llm.turn_edits import ANSWERED, OPENING, EditGrammar
from tests.comparison import assert_rows_equal

SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\v\f\r"


def enumerate_repairs(symbols, budget, roles="", cost=0, audit=""):
    """Yield the cost and audit string of every valid repair that costs at most ``budget``."""
    if cost > budget or not re.fullmatch("s?(ua)*u?", roles):
        return
    if not symbols and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for role in "ua":
        yield from enumerate_repairs(
            symbols, budget, roles + role, cost + 3, audit + "I"
        )
    if symbols:
        rest = symbols[1:]
        keep_cost = cost + 3 * symbols[0].isupper()
        yield from enumerate_repairs(rest, budget, roles, cost + 4, audit + "D")
        yield from enumerate_repairs(
            rest, budget, roles + symbols[0].lower(), keep_cost, audit + "K"
        )
        for role in "ua" if symbols[0] != "-" else "":
            yield from enumerate_repairs(
                rest, budget, roles + role, keep_cost + 3, audit + "R"
            )


def reference_repair(rows):
    """Return one conversation's report and repaired turns using row-by-row dynamic programming."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best_paths, seen, defects = {"": (0, "", ())}, set(), []

    def extend_paths(paths, options):
        for last_role, (cost, audit, turns) in list(paths.items()):
            for edit_cost, edit, role, text, turn in options:
                if role and role[0] in transitions[last_role]:
                    yield role[0], (
                        cost + edit_cost,
                        audit + edit,
                        (*turns, (role, text, edit, turn)),
                    )

    def select_min_cost(paths):
        return dict(sorted(paths, key=lambda path: path[1][:2], reverse=True))

    def with_insertions(paths):
        options = [(3, "I", role, "", None) for role in ("user", "assistant")]
        for _ in range(3):
            paths = select_min_cost([*paths.items(), *extend_paths(paths, options)])
        return paths

    for turn, role, text in rows:
        stripped = (text or "").strip(WHITESPACE)
        checks = {
            "b": not stripped,
            "d": (role, text) in seen,
            "t": stripped[-1:] not in ".!?",
            "": True,
        }
        defects.append(
            defect := next(code for code, applies in checks.items() if applies)
        )
        seen.add((role, text))
        options = [(0, "K", role), (3, "R", "user"), (3, "R", "assistant")] * (
            defect in "t"
        )
        options = [
            (edit_cost + 3 * len(defect), *rest, text, turn)
            for edit_cost, *rest in options
        ]
        best_paths = with_insertions(best_paths)
        deletions = [
            (last_role, (path[0] + 4, path[1] + "D", path[2]))
            for last_role, path in best_paths.items()
        ]
        best_paths = select_min_cost([*deletions, *extend_paths(best_paths, options)])

    cost, audit, turns = min(
        path
        for last_role, path in with_insertions(best_paths).items()
        if last_role in "a"
    )
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_initials = [(role or " ")[0] for _, role, _ in rows]
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials)
    )
    return (gaps, *map(defects.count, "bdt"), invalid_transitions, cost, audit), turns


def digest(turns):
    transcript = "\n".join(f"{role}:{text}" for role, text, *_ in turns)
    return hashlib.sha256(transcript.encode()).hexdigest()


def test_grammar_derives_every_sequence_with_shared_rules():
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 60)) for _ in range(200)]
    sequences += [[0] * 999, [1, 2] * 500]
    rules, roots = re_pair(sequences, terminals=3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [expansions[root] for root in roots] == sequences
    assert rules[0] == (0, 0) and len(rules) < sum(map(len, sequences)) / 4
    assert len(EditGrammar(["ua" * 2**12, "ua" * 2**11]).rules) == 13


def test_short_conversations_get_min_cost_edits_with_lexicographic_tie_break():
    sequences = [
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaxUA-", repeat=size)
    ]
    grammar = EditGrammar(f"{sequence}$" for sequence in sequences)
    for sequence in sequences:
        cost, steps = grammar.edits(f"{sequence}$", OPENING, ANSWERED)
        assert (cost, steps[::2]) == min(
            enumerate_repairs(sequence, budget=4 * len(sequence))
        ), sequence


def test_repairs_known_example_and_handles_empty_input(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Good day! \n"),
        (1, 5, "user", "And now"),
        (1, 6, "assistant", None),
        (2, None, None, " "),
    ]
    input_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS place", "2 AS segment"
    )
    report_df, turns_df = repair_conversations(input_df)
    assert_rows_equal(
        report_df, [(1, 2, 1, 1, 1, 3, 15, "KKDRDD"), (2, 0, 1, 0, 0, 0, 4, "D")]
    )
    assert_rows_equal(
        turns_df,
        [
            (1, 0, "system", "Be brief.", "K", 0),
            (1, 1, "user", "Hello?", "K", 1),
            (1, 2, "assistant", "Good day! \n", "R", 2),
        ],
    )
    empty_result = repair_conversations(input_df.limit(0))
    assert [(df.dtypes, df.collect()) for df in empty_result] == [
        (report_df.dtypes, []),
        (turns_df.dtypes, []),
    ]


@pytest.mark.parametrize("segment_turns", [1, 5, 4096])
def test_edge_cases_match_reference_regardless_of_segment_size(
    unbroadcast, segment_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
    edge_case_texts = [
        None,
        "",
        " \t",
        "Same.",
        "é? \r",
        "x" * 50_000,
        "x" * 50_000 + ".",
    ]

    def make_row(size):
        text = f"{rng.random()}{rng.choice('..!? ')}"
        turn = rng.choice([None, *[rng.randrange(-2, size)] * 9])
        return (
            turn,
            rng.choice(roles),
            rng.choice(edge_case_texts) if rng.random() < 0.2 else text,
        )

    sizes = {
        None: 6,
        -1: 1000,
        **{conv_id: rng.randint(1, 14) for conv_id in range(250)},
    }
    conversations = {
        conv_id: [make_row(size) for _ in range(size)]
        for conv_id, size in sizes.items()
    }
    conversations[0] *= 2
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    rng.shuffle(rows)

    turns_df = unbroadcast.createDataFrame(rows, SCHEMA)
    actual = repair_conversations(turns_df, segment_turns=segment_turns)
    expected = {
        conv_id: reference_repair(rows) for conv_id, rows in conversations.items()
    }
    assert_rows_equal(
        actual.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    expected_turns = {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }
    assert_rows_equal(
        actual.turns,
        [
            (conv_id, n, *turn)
            for conv_id, turns in expected_turns.items()
            for n, turn in enumerate(turns)
        ],
    )
    assert_rows_equal(
        compute_transcript_digests(actual.turns),
        zip(expected_turns, map(digest, expected_turns.values())),
    )
