"""Test conversation repair against brute-force and dynamic programming references. All turns are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import batched, pairwise, product

import pytest

from tests.helpers import make_df, rows
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.conversation_repair import repair_conversations, build_repair_report
from tillcast.llm.kernels import role_edits

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
WHITESPACE = " \t\n\v\f\r"


def brute_force_repair(signature: str) -> tuple[int, str]:
    """Find the cheapest valid repair by trying every edit of every turn, with up to two insertions per position."""
    inserts = [
        (3 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua")
    ]
    edit_options = [inserts]
    for role_code, fault in batched(signature, 2):
        penalty = 3 * (fault == "t")
        keep_or_relabel = [
            (penalty, "K", role_code),
            (3 + penalty, "R", "u"),
            (3 + penalty, "R", "a"),
        ]
        edit_options += [
            [(4, "D", ""), *(keep_or_relabel if fault not in "bd" else [])],
            inserts,
        ]
    candidates = (zip(*edits) for edits in product(*edit_options))
    return min(
        (sum(costs), "".join(audit))
        for costs, audit, roles in candidates
        if VALID_ROLE_PATTERN.fullmatch("".join(roles))
    )


def reference_report(turns: list[tuple]) -> tuple:
    """Compute the expected report for one conversation's ``(turn, role, text)`` rows.

    Uses dynamic programming, keeping the cheapest repaired prefix for each final role.
    """
    turns = [(turn, role or "", text or "") for turn, role, text in turns]
    turns.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            row[1].encode(),
            row[2].encode(),
        )
    )
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        faults.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "t" if last_char not in ".!?" else "-"
        )
        seen.add((role, text))

    def extend(best: dict, edits: list[tuple]) -> dict:
        next_best = {}
        for (last_role, (cost, audit, lines)), (
            edit_cost,
            edit_code,
            role,
            text,
        ) in product(best.items(), edits):
            if role is None or (
                role and last_role + role[0] in ("s", "u", "su", "ua", "au")
            ):
                candidate = (
                    cost + edit_cost,
                    audit + edit_code,
                    lines if role is None else [*lines, f"{role}:{text}"],
                )
                key = last_role if role is None else role[0]
                next_best[key] = min(next_best.get(key, candidate), candidate)
        return next_best

    inserts = [(0, "", None, ""), (3, "I", "user", ""), (3, "I", "assistant", "")]
    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(turns, faults):
        penalty = 3 * (fault == "t")
        keep_or_relabel = [
            (penalty, "K", role, text),
            (3 + penalty, "R", "user", text),
            (3 + penalty, "R", "assistant", text),
        ]
        best = extend(
            extend(extend(best, inserts), inserts),
            [(4, "D", None, ""), *keep_or_relabel * (fault not in "bd")],
        )
    cost, audit, lines = min(
        candidate
        for last_role, candidate in extend(extend(best, inserts), inserts).items()
        if last_role in ("", "a")
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        gaps,
        *map(faults.count, "bdt"),
        illegal_transitions,
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_conversation(
    rng: random.Random, n_turns: int, corruption_rate: float
) -> list[tuple]:
    def maybe_corrupt(valid_value, *replacements):
        return (
            rng.choice(replacements) if rng.random() < corruption_rate else valid_value
        )

    return [
        (
            maybe_corrupt(turn, None, turn - 1, turn + 5),
            maybe_corrupt(
                ("user", "assistant")[turn % 2],
                "user",
                "assistant",
                "system",
                "agent",
                "tool",
                "User",
                "",
                None,
            ),
            maybe_corrupt(
                f"Turn {turn}.",
                "Again!",
                "Again!",
                "So? \n",
                "cut",
                f"cut {turn}",
                "x.\xa0",
                " \t",
                "",
                None,
            ),
        )
        for turn in range(n_turns)
    ]


@pytest.fixture(scope="module")
def conversations() -> list[list[tuple]]:
    rng = random.Random(11)
    sizes = [*(rng.randint(1, 12) for _ in range(300)), 64, 65, 700, 700]
    random_conversations = [
        random_conversation(rng, size, (0.1, 0.7)[i % 2])
        for i, size in enumerate(sizes)
    ]
    with_leading_blanks = [
        *((turn, "user", "") for turn in range(150)),
        (150, "system", "Be brief."),
        (151, "user", "Hi!"),
    ]
    return [
        *random_conversations,
        with_leading_blanks,
        [(1, "user", "Same.")] * 200,
        [(None, None, None)] * 70,
    ]


def test_min_cost_search_matches_brute_force():
    turn_codes = [role_code + fault for role_code in "sua?" for fault in "-t"] + ["ub"]
    rng = random.Random(2)
    signatures = [
        "".join(codes)
        for size in range(3)
        for codes in product(turn_codes, repeat=size)
    ]
    for signature in [
        *signatures,
        *("".join(rng.choices(turn_codes, k=3)) for _ in range(40)),
    ]:
        assert role_edits.find_min_cost_edits(signature) == brute_force_repair(
            signature
        ), signature


def test_suffix_bounds_never_exceed_true_cost(monkeypatch):
    rng = random.Random(4)
    original_suffix_bounds = role_edits._suffix_bounds
    monkeypatch.setattr(
        role_edits, "_suffix_bounds", lambda turns: [(0, 0, 0, 0)] * (len(turns) + 1)
    )
    for _ in range(200):
        turns = [
            (rng.choice("suuaa?"), rng.choice("---tbd"))
            for _ in range(rng.randint(0, 9))
        ]
        for path in role_edits.ways_through("".join(map("".join, turns))):
            assert original_suffix_bounds(turns)[0][path.entry] <= path.cost


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("part_turns", [1, 5, 64, 1000])
def test_report_is_independent_of_chunk_size(spark, conversations, part_turns):
    turns_df = make_df(
        TURNS_SCHEMA,
        [
            (conv_id, *row)
            for conv_id, turns in enumerate(conversations)
            for row in turns
        ],
    )
    chunks_df = repair_conversations(turns_df.repartition(4), part_turns).cache()
    assert rows(build_repair_report(chunks_df)) == [
        (conv_id, *reference_report(turns))
        for conv_id, turns in enumerate(conversations)
    ]
    assert chunks_df.where(f"size(found) > {part_turns}").isEmpty()


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Anyone"),
        ("assistant", " "),
    ]
    turns_df = make_df(
        TURNS_SCHEMA,
        [
            (1, 2 * turn, *message)
            for turn, message in enumerate(
                [*messages, ("assistant", "Yes."), messages[0]]
            )
        ],
    )
    (chunk,) = repair_conversations(
        turns_df.union(make_df(TURNS_SCHEMA, [(1, 13, "user", "Bye.")]))
    ).collect()
    expected_faults = [
        None,
        None,
        "duplicate",
        "truncated",
        "blank",
        None,
        "duplicate",
        None,
    ]
    assert ([row.fault for row in chunk.found], chunk.cost, chunk.audit) == (
        expected_faults,
        19,
        "KKDDDKDKI",
    )
    assert chunk.repaired == [
        *messages[:2],
        ("assistant", "Yes."),
        ("user", "Bye."),
        ("assistant", ""),
    ]


@pytest.mark.parametrize("part_turns", [1, 64])
def test_handles_null_ids_long_texts_and_conflicting_columns(spark, part_turns):
    turns = [
        (0, "user", "word " * 400_000 + "?"),
        (1, "assistant", "." + " " * 100_000 + "x"),
    ]
    turns_df = with_conflicting_columns(
        make_df(TURNS_SCHEMA, [(None, *row) for row in turns]),
        "conv",
        "part",
        "turns",
        "cost",
        "place",
    )
    assert rows(build_repair_report(repair_conversations(turns_df, part_turns))) == [
        (None, *reference_report(turns))
    ]


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(repair_conversations(make_df(TURNS_SCHEMA, []))).collect()
        == []
    )
