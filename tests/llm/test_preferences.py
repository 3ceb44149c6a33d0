"""Test preference formatting against a reference renderer. All chat turns are synthetic."""

from __future__ import annotations

import os
import random
import re

import pytest

from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.preferences import ChatTemplate, format_preferences

pytestmark = pytest.mark.usefixtures("spark")

TURNS_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<<", ":", ">>", " ")


def render(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_spans(parts: list, side: str) -> list[str]:
    return [
        part[side][span.start : span.end]
        for part in parts
        for span in part[f"{side}_mask"]
    ]


@pytest.mark.parametrize("part_turns", [None, 3])
def test_pairs_match_reference_renderer_with_and_without_splitting(part_turns):
    rng = random.Random(0)

    def generate_turns(max_turns: int) -> list[tuple[str, str]]:
        texts = ["", "yes", "é😀\n", "long " * 20_000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    pairs = [
        (prefix + generate_turns(5), prefix + generate_turns(5))
        for prefix in ([("system", "hi"), *generate_turns(7)] for _ in range(40))
    ]
    records = [
        (pair_id, side, turn, *message)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(("chosen", "rejected"), pair)
        for turn, message in enumerate(turns)
    ]
    result = format_preferences(
        make_df(TURNS_SCHEMA, rng.sample(records, len(records))), part_turns=part_turns
    )
    assert not re.search("Python|Pandas|InArrow", physical_plan(result))
    all_parts = result.orderBy("part").collect()
    for pair_id, pair in enumerate(pairs):
        parts, prefix = [
            part for part in all_parts if part.pair_id == pair_id
        ], os.path.commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render(prefix)
        assert sum(part.prompt_turns for part in parts) == len(prefix)
        for side, completion in zip(
            ("chosen", "rejected"), (turns[len(prefix) :] for turns in pair)
        ):
            assert "".join(part[side] for part in parts) == render(completion)
            assert extract_loss_spans(parts, side) == [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]


@pytest.mark.usefixtures("many_partitions")
def test_long_conversation_with_duplicate_turn_numbers_is_split_only_when_requested():
    turns = [(turn % 2 or None, "assistant", f"{turn:04}") for turn in range(2500)]
    records = [(1, "chosen", *row) for row in turns] + [
        (1, "rejected", *row) for row in turns if row[2] != "0100"
    ]
    size_exprs = (
        "part",
        "prompt_turns",
        "size(chosen_mask) AS good",
        "size(rejected_mask) AS bad",
    )
    unsplit_df, split_df = (
        format_preferences(
            make_df(TURNS_SCHEMA, records), SHORT_TEMPLATE, part_turns
        ).selectExpr(*size_exprs)
        for part_turns in (None, 1000)
    )
    assert rows(unsplit_df) == [(0, 1300, 1200, 1199)]
    assert rows(split_df) == [(0, 1000, 0, 0), (1, 300, 700, 700), (2, 0, 500, 499)]


@pytest.mark.parametrize("part_turns", [None, 2])
def test_usable_flag_is_consistent_across_parts_of_a_pair(part_turns):
    user_a = ("user", "a")
    user_b = ("user", "b")
    good = ("assistant", "good")
    bad = ("assistant", "bad")
    pairs = [
        ([user_a, good, user_a, good, user_a, good], [user_a, good, user_a, bad], True),
        ([user_a, good], [user_a, user_b, user_a, bad], True),
        ([user_a, user_a, good], [user_a, user_b, good], True),
        ([user_a, good, user_a, good], [user_a, good, user_a, good], False),
        ([user_a, good, good, good], [user_a, good, good, user_b], False),
        ([user_a, good, user_a, good], [], False),
    ]
    records = [
        (pair_id, side, turn, *message)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(("chosen", "rejected"), pair)
        for turn, message in enumerate(turns)
    ]
    result = format_preferences(make_df(TURNS_SCHEMA, records), part_turns=part_turns)
    assert set(rows(result, "pair_id", "usable")) == {
        (pair_id, pair[2]) for pair_id, pair in enumerate(pairs)
    }


def test_edge_case_rows():
    records = [
        *[(1, "chosen", 0, None, None)] * 2,
        (1, "rejected", 10, None, ""),
        (1, "chosen", None, "assistant", "last"),
        (1, "chosen", 1, "assistant", "b"),
        (1, "chosen", 1, "assistant", "a"),
        (1, "rejected", 20, "assistant", "x>>> <<user:"),
        (2, "chosen", -5, "assistant", "alone"),
        (3, "chosen", 0, "assistant", "same"),
        (3, "rejected", 0, "assistant", "same"),
        (None, "chosen", 0, "user", "no pair"),
        (4, None, 0, "user", "no side"),
    ]
    result = format_preferences(
        with_conflicting_columns(
            make_df(TURNS_SCHEMA, records), "chosen", "part", "common"
        ),
        SHORT_TEMPLATE,
    )
    expected_chosen = "<<assistant:a>> <<assistant:b>> <<assistant:last>> "
    assert rows(result, "pair_id", "prompt", "chosen", "rejected", "usable") == [
        (1, "<<unknown:>> ", expected_chosen, "<<assistant:x> > > < <user:>> ", True),
        (2, "", "<<assistant:alone>> ", "", False),
        (3, "<<assistant:same>> ", "", "", False),
    ]
    assert rows(format_preferences(make_df(TURNS_SCHEMA, []))) == []
