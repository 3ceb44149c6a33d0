"""Format pairs of chosen and rejected conversations for preference training, using only Spark SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.functions.sql import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    literal,
    is_in,
    over,
)
from tillcast.llm.rows import join_key_table
from tillcast.operators.ranking import add_running_total
from tillcast.session import materialize

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text, ``closing`` and ``gap``. Defaults to ChatML.

    The loss mask covers the text and the closing token of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if min(len(self.opening), len(self.closing)) < 2 or not self.trained_roles:
            raise ValueError(
                "A template needs opening and closing marks of two or more characters, and a trained role"
            )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render each pair's longest common prefix of turns as the prompt, and the rest as two completions with loss masks.

    ``turns`` has ``(pair_id, side, turn, role, text)``, where ``side`` is ``chosen`` or ``rejected``; other columns are
    ignored. The result has ``pair_id``, ``part``, ``prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected``,
    and ``chosen_mask`` and ``rejected_mask``, which list the character spans to train on as ``start`` (zero-based) and
    ``end`` (exclusive). ``usable`` is true if both masks are non-empty, so it is false for identical or one-sided pairs.

    By default each pair is one row with ``part`` 0, regardless of length. Set ``part_turns`` if a pair might not fit in
    a task: pairs with more turns on either side are then split into rows of that many turns. These chunks are not
    standalone examples; concatenating their texts in order gives the pair's, and ``usable`` applies to the whole pair.

    Turns are ordered by number (nulls last), then by role and text, and compared by role and text. A null role becomes
    ``unknown`` and a null text becomes the empty string. Rows are deduplicated, and those with a null ``pair_id`` or an
    invalid side are dropped. Special tokens inside a turn are escaped with a space. Empty input gives empty output.
    """
    entries = turns.where(
        f"pair_id IS NOT NULL AND {is_in('side', _SIDES)}"
    ).selectExpr(
        "pair_id",
        "side",
        "struct(turn IS NULL, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text) AS entry",
    )
    if part_turns is None:
        compared = _compare_unchunked(entries, template)
    else:
        turn_counts = aggregate(
            entries,
            ["pair_id AS row_key"],
            **{side: f"count_if(side = '{side}')" for side in _SIDES},
        )
        long_pair_ids = materialize(
            turn_counts.where(f"greatest(chosen, rejected) > {part_turns}").select(
                "row_key"
            )
        )
        short_entries, long_entries = (
            join_key_table(entries, "pair_id", long_pair_ids, how)
            for how in ("left_anti", "left_semi")
        )
        compared = _compare_unchunked(short_entries, template).unionByName(
            _compare_chunked(long_entries, template, part_turns)
        )
    rendered = with_columns_no_pushdown(
        compared,
        shared=_render_turns("slice(chosen, 1, common)", template),
        good=_render_turns("slice(chosen, common + 1, size(chosen))", template),
        bad=_render_turns("slice(rejected, common + 1, size(rejected))", template),
    )
    return rendered.selectExpr(
        "pair_id",
        "part",
        "common AS prompt_turns",
        "concat_ws('', shared.text) AS prompt",
        "concat_ws('', good.text) AS chosen",
        "concat_ws('', bad.text) AS rejected",
        f"{_mask('good', template)} AS chosen_mask",
        f"{_mask('bad', template)} AS rejected_mask",
        "usable",
    )


def _find_common_prefix(entries: DataFrame) -> DataFrame:
    """Collect each part's sorted ``chosen`` and ``rejected`` turns, with their common prefix length as ``common``."""
    side_aggs = {
        side: f"sort_array(collect_set(entry) FILTER (WHERE side = '{side}'))"
        for side in _SIDES
    }
    matches_expr = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length_expr = (
        f"int(array_position(array_append({matches_expr}, false), false)) - 1"
    )
    return with_columns_no_pushdown(
        aggregate(entries, ["pair_id", "part"], **side_aggs), common=prefix_length_expr
    )


def _compare_unchunked(entries: DataFrame, template: ChatTemplate) -> DataFrame:
    usable_expr = " AND ".join(
        f"{_last_trained_position(side, template)} > common" for side in _SIDES
    )
    return with_columns(
        _find_common_prefix(with_columns(entries, part="0L")), usable=usable_expr
    )


def _compare_chunked(
    entries: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Apply ``_find_common_prefix`` in chunks to conversations of any length, and flag whether each pair is ``usable``.

    Parts after the two sides diverge have no common turns. Only a small summary of each part goes to the pair's task.
    """
    numbered = add_running_total(
        entries.distinct(), ["pair_id", "side"], "entry", "1", "place"
    )
    parts = materialize(
        _find_common_prefix(
            with_columns(numbered, part=f"(place - 1) DIV {part_turns}")
        )
    )
    summaries = parts.selectExpr(
        "pair_id",
        "part",
        "common",
        "common < greatest(size(chosen), size(rejected)) AS differs",
        *(
            f"{_last_trained_position(side, template)} AS last_{side}"
            for side in _SIDES
        ),
    )
    summaries = with_columns(
        summaries, forked=f"any(differs) {over(['pair_id'], 'part', PRECEDING_FRAME)}"
    )
    usable_expr = " AND ".join(
        f"any(last_{side} > if(forked, 0, common)) {over(['pair_id'])}"
        for side in _SIDES
    )
    part_flags = summaries.selectExpr(
        "struct(pair_id, part) AS row_key", "forked", f"{usable_expr} AS usable"
    )
    flagged_parts = join_key_table(parts, "struct(pair_id, part)", part_flags, "inner")
    return with_columns(flagged_parts, common="if(forked, 0, common)").drop("forked")


def _last_trained_position(turns_expr: str, template: ChatTemplate) -> str:
    """Build SQL for the one-based position of the last turn with a trained role, or 0 if there is none."""
    positions_expr = f"transform({turns_expr}, (own, i) -> if({is_in('own.role', template.trained_roles)}, i + 1, 0))"
    return f"coalesce(array_max({positions_expr}), 0)"


def _escape_special_tokens(text_expr: str, template: ChatTemplate) -> str:
    """Build SQL that inserts a space after each special token's first character, so it cannot open or close a turn."""
    pattern = "|".join(
        f"(?<={re.escape(token[0])})(?={re.escape(token[1:])})"
        for token in (template.opening, template.closing)
    )
    has_token_expr = f"contains({text_expr}, {literal(template.opening)}) OR contains({text_expr}, {literal(template.closing)})"
    return f"if({has_token_expr}, regexp_replace({text_expr}, {literal(pattern)}, ' '), {text_expr})"


def _render_turns(turns_expr: str, template: ChatTemplate) -> str:
    """Build SQL that maps each turn to its rendered ``text``, its ``header`` length and a ``trained`` flag."""
    header_expr = f"concat({literal(template.opening)}, {_escape_special_tokens('own.role', template)}, {literal(template.separator)})"
    text_expr = f"concat({header_expr}, {_escape_special_tokens('own.text', template)}, {literal(template.closing + template.gap)})"
    trained_expr = is_in("own.role", template.trained_roles)
    return f"transform({turns_expr}, own -> struct({text_expr} AS text, length({header_expr}) AS header, {trained_expr} AS trained))"


def _mask(rendered_col: str, template: ChatTemplate) -> str:
    end_expr = "done.length + length(own.text)"
    span_expr = f"struct(done.length + own.header AS start, {end_expr} - {len(template.gap)} AS end)"
    return f"""aggregate(
        {rendered_col},
        struct(0 AS length, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (done, own) -> struct({end_expr} AS length, if(own.trained, array_append(done.spans, {span_expr}), done.spans) AS spans),
        done -> done.spans)"""
