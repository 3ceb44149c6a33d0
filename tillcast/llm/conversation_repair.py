"""Detect faults in chat logs and repair their structure with minimum-cost edits.

A valid conversation is either empty or has an optional system turn followed by alternating user and assistant turns,
ending with an assistant turn. Keeping a turn costs 0, relabelling it with the expected role 3, deleting it 4, and
inserting an empty turn 3. Blank and duplicate turns must be deleted, and retaining a truncated turn costs an extra 3.

No row holds more than ``turns_per_part`` turns. Longer conversations are split into parts, each part is solved for every
possible pair of entry and goal states, and only the resulting costs are chained. Splitting does not change the edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.llm.kernels import role_edits
from tillcast.llm.kernels.role_edits import (
    BLANK,
    CLOSED,
    DUPLICATE,
    EMPTY,
    SOUND,
    TRUNCATED,
    Transition,
)
from tillcast.llm.rows import join_key_table
from tillcast.llm.texts import iter_chunk_slices
from tillcast.session import materialize, spread

MAX_TURNS_PER_PART = 64
FAULTS = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
COUNT_COLUMNS = ("gaps", *FAULTS.values(), "illegal", "cost")

_VALID_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_VISIBLE = literal(r"[^\x20\x09-\x0D]")
_FINISHED = literal(r"[.!?][\x20\x09-\x0D]*+\z")
_TEXT_FAULT_EXPR = f"""
    CASE WHEN NOT rlike(text, {_VISIBLE}) THEN '{BLANK}'
         WHEN NOT rlike(text, {_FINISHED}) THEN '{TRUNCATED}'
         ELSE '{SOUND}' END"""
_SHAPE_EXPR = "concat_ws('', transform(turns, x -> if(left(x.role, 1) IN ('s', 'u', 'a'), left(x.role, 1), '?') || x.fault))"
_TRANSITIONS_TYPE = "array<struct<entry: int, goal: int, cost: bigint>>"
_ROUTE_TYPE = "array<struct<part: bigint, entry: int, goal: int>>"
_EDITS_SCHEMA = (
    "cost bigint, audit string, turns array<struct<source: int, role: string>>"
)
# The lower bits of monotonically_increasing_id() are the row's offset in its range partition; the upper bits are the partition ID.
_RANGE_BITS = 33
_REPORTS_PER_BATCH = 1024


def repair_conversations(
    turns_df: DataFrame, turns_per_part: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Repair the conversations in a table with ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per part.

    A conversation of up to ``turns_per_part`` rows is a single part with ``is_whole`` set. The parts of a longer one
    are ordered by ``part``. ``found`` lists a part's input rows as ``(turn, role, fault)``, and ``repaired`` lists the
    resulting ``(role, text)`` turns. ``cost`` is the minimum edit cost and ``audit`` is the edit script that achieves
    it, with ties broken by ASCII order.

    Rows are ordered by ``turn`` (nulls first), then by role and text. A row's fault is the first that applies: ``blank``
    (only ASCII whitespace), ``duplicate`` (same role and text as an earlier row), ``truncated`` (no trailing ``.``,
    ``!`` or ``?``), otherwise null. Roles are classified by their first letter. Null roles and texts are treated as
    empty strings, and rows with a null ID form one conversation. Other columns are ignored, and empty input yields
    empty output. Texts are never truncated and are not passed to the edit search.
    """
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    turn_counts = aggregate(normalized_df, ["conv AS row_key"], n_turns="count(*)")
    long_ids = materialize(
        turn_counts.where(f"n_turns > {turns_per_part}").select("row_key")
    )
    if long_ids.isEmpty():
        return _apply_edits(_collect_short_conversations(normalized_df))
    short_df, long_df = (
        join_key_table(normalized_df, "conv", long_ids, how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_edits(_collect_short_conversations(short_df)).union(
        _apply_edits(_split_long_conversations(long_df, turns_per_part))
    )


def build_repair_report(parts_df: DataFrame) -> DataFrame:
    """Summarise ``repair_conversations`` output as one row per conversation, with counts, full ``audit`` and checksum.

    ``gaps`` counts the missing turn numbers between the minimum and maximum turn, and ``illegal`` counts adjacent turns
    with an invalid role transition. ``repaired_sha256`` hashes the repaired ``role:text`` lines. Hashing is sequential,
    so the parts of a long conversation are streamed through a single task, which keeps only a few in memory at a time.
    """
    lines_expr = "transform(repaired, x -> x.role || ':' || x.text)"
    serialized_df = parts_df.selectExpr(
        "* EXCEPT (repaired)", f"binary(array_join({lines_expr}, '\\n')) AS lines"
    )
    multipart_df = (
        serialized_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    fields = StructType.fromDDL(f"{counts_ddl}, audit string, repaired_sha256 string")
    schema = StructType([parts_df.schema["conv_id"], *fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["lines"])
        )
        parts_by_id = groupby(
            (part for batch in chunks for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        for reports in batched(
            (
                {"conv_id": conv_id, **_summarize_parts(parts)}
                for conv_id, parts in parts_by_id
            ),
            _REPORTS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(reports), arrow_schema)

    return (
        serialized_df.where("is_whole")
        .mapInArrow(summarize_partition, schema)
        .union(multipart_df.mapInArrow(summarize_partition, schema))
    )


def _collect_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single part with ``turns``, ``entry`` and ``goal`` columns."""
    sorted_turns_expr = f"sort_array(collect_list(struct(turn, role, text, {_TEXT_FAULT_EXPR} AS flaw)))"
    is_duplicate_expr = (
        "exists(slice(listed, 1, i), y -> y.role = x.role AND y.text = x.text)"
    )
    state_exprs = (f"{EMPTY} AS entry", f"{CLOSED} AS goal")
    grouped_df = aggregate(turns_df, ["conv"], listed=sorted_turns_expr)
    return grouped_df.selectExpr(
        "conv",
        "0L AS part",
        "true AS is_whole",
        f"{_turns_with_faults_expr(is_duplicate_expr)} AS turns",
        *state_exprs,
    )


def _split_long_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts with the same schema as ``_collect_short_conversations``.

    Rows are salted with their source partition ID so that identical rows can also be spread across partitions.
    """
    sort_keys = ("conv", "turn", "role", "text", "salt")
    sorted_df = (
        with_columns(turns_df, salt="spark_partition_id()")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    indexed_df = materialize(
        with_columns(sorted_df, place="monotonically_increasing_id()")
    )
    part_expr = f"place - place % {2**_RANGE_BITS} % {turns_per_part} AS part"
    first_occurrences = aggregate(
        indexed_df, ["conv", "role", "sha2(text, 256) AS digest"], place="min(place)"
    )
    first_occurrences = aggregate(
        first_occurrences, ["conv", part_expr], firsts="collect_list(place)"
    )
    sorted_turns_expr = f"sort_array(collect_list(struct(place, turn, role, text, {_TEXT_FAULT_EXPR} AS flaw)))"
    grouped_df = aggregate(
        spread(indexed_df.selectExpr("*", part_expr), ["conv", "part"]),
        ["conv", "part"],
        listed=sorted_turns_expr,
    )
    turns_expr = (
        _turns_with_faults_expr("array_contains(firsts, x.place) IS NOT TRUE")
        + " AS turns"
    )
    parts_df = grouped_df.join(first_occurrences, ["conv", "part"], "left").selectExpr(
        "conv", "part", "false AS is_whole", turns_expr
    )
    transitions_df = parts_df.select(
        "conv",
        "part",
        _apply_batch_udf(role_edits.ways_through, _TRANSITIONS_TYPE, _SHAPE_EXPR).alias(
            "ways"
        ),
    )
    return parts_df.join(_resolve_part_states(transitions_df), ["conv", "part"])


def _resolve_part_states(transitions_df: DataFrame) -> DataFrame:
    """Resolve each part's ``entry`` and ``goal`` by chaining transitions within, then across, range partitions."""
    members_expr = "sort_array(collect_list(struct(part, ways)))"
    ranges_df = materialize(
        aggregate(
            transitions_df,
            ["conv", f"shiftright(part, {_RANGE_BITS}) AS stretch"],
            members=members_expr,
        )
    )
    ranges_df = ranges_df.withColumnRenamed("stretch", "part")
    conversations_df = aggregate(
        ranges_df.withColumn(
            "ways", _apply_batch_udf(_chain_segments, _TRANSITIONS_TYPE, "members")
        ),
        ["conv"],
        members=members_expr,
    )
    range_states_df = conversations_df.select(
        "conv",
        inline(
            _apply_batch_udf(
                _route_segments, _ROUTE_TYPE, "members", str(EMPTY), str(CLOSED)
            )
        ),
    )
    part_states_col = inline(
        _apply_batch_udf(_route_segments, _ROUTE_TYPE, "members", "entry", "goal")
    )
    return ranges_df.join(range_states_df, ["conv", "part"]).select(
        "conv", part_states_col
    )


def _apply_edits(parts_df: DataFrame) -> DataFrame:
    """Find and apply each part's minimum-cost edits. The search is memoised because there are few distinct shapes."""
    arrow_type = to_arrow_type(DataType.fromDDL(_EDITS_SCHEMA))

    @arrow_udf(_EDITS_SCHEMA)
    def search_edits_udf(
        shapes: pa.Array, entries: pa.Array, goals: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (shapes, entries, goals))
        return pa.array(map(lru_cache(None)(_search_edits), *columns), arrow_type)

    fault_cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in FAULTS.items()
    )
    role_expr = "nvl(x.role, get(turns, x.source).role)"
    text_expr = "nvl(get(turns, x.source).text, '')"
    return parts_df.withColumn(
        "edits", search_edits_udf(expr(_SHAPE_EXPR), "entry", "goal")
    ).selectExpr(
        "conv.conv_id",
        "part",
        "is_whole",
        f"transform(turns, x -> struct(x.turn AS turn, x.role AS role, CASE x.fault {fault_cases} END AS fault)) AS found",
        "edits.cost",
        "edits.audit",
        f"transform(edits.turns, x -> struct({role_expr} AS role, {text_expr} AS text)) AS repaired",
    )


def _turns_with_faults_expr(is_duplicate_expr: str) -> str:
    fault_expr = (
        f"if(x.flaw != '{BLANK}' AND {is_duplicate_expr}, '{DUPLICATE}', x.flaw)"
    )
    return f"transform(listed, (x, i) -> struct(x.turn AS turn, x.role AS role, x.text AS text, {fault_expr} AS fault))"


def _apply_batch_udf(function: Callable, result_type: str, *arg_exprs: str) -> Column:
    """Apply the row-wise ``function`` to the given SQL expressions through a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def batch_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(scalar.as_py() for scalar in row)) for row in zip(*columns)],
            arrow_type,
        )

    return batch_udf(*map(expr, arg_exprs))


def _search_edits(shape: str, entry: int, goal: int) -> tuple:
    cost, edit_script = role_edits.find_min_cost_edits(shape, entry, goal)
    return (
        cost,
        edit_script,
        list(role_edits.iter_edited_turns(shape, entry, edit_script)),
    )


def _parse_segments(members: list[dict]) -> list[list[Transition]]:
    return [
        [Transition(**transition) for transition in member["ways"]]
        for member in members
    ]


def _chain_segments(members: list[dict]) -> list[Transition]:
    return role_edits.chain_transitions(_parse_segments(members))


def _route_segments(
    members: list[dict], entry: int, goal: int
) -> list[tuple[int, int, int]]:
    segments = _parse_segments(members)
    _, chosen_indices = role_edits.choose_transitions(segments, entry, goal)
    return [
        (member["part"], transitions[i].entry, transitions[i].goal)
        for member, transitions, i in zip(members, segments, chosen_indices)
    ]


def _summarize_parts(parts: Iterable[dict]) -> dict:
    counts = Counter()
    edit_scripts = []
    checksum = hashlib.sha256()
    separator = b""
    prev_tail = []
    for part in parts:
        counts.update(row["fault"] for row in part["found"])
        for prev_row, next_row in pairwise(prev_tail + part["found"]):
            counts["illegal"] += (
                prev_row["role"][:1],
                next_row["role"][:1],
            ) not in _VALID_TRANSITIONS
            counts["gaps"] += prev_row["turn"] is not None and max(
                next_row["turn"] - prev_row["turn"] - 1, 0
            )
        prev_tail = part["found"][-1:]
        counts["cost"] += part["cost"]
        edit_scripts.append(part["audit"])
        if part["lines"]:
            checksum.update(separator + part["lines"])
            separator = b"\n"
    return {name: counts[name] for name in COUNT_COLUMNS} | {
        "audit": "".join(edit_scripts),
        "repaired_sha256": checksum.hexdigest(),
    }
