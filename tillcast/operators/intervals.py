"""Interval merging and range joins for tables of time intervals.

An interval runs from ``first_ds`` to ``last_ds`` inclusive, as dates or timestamps without a time zone. It is treated
as empty if either bound is null or if it ends before it starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.operators.ranking import add_running_total

DAY, HOUR = "INTERVAL 1 DAY", "INTERVAL 1 HOUR"

_IS_VALID = "first_ds <= last_ds"


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], step: str = DAY
) -> DataFrame:
    """Merge intervals that overlap or are at most one ``step`` apart into ``(*keys, first_ds, last_ds, n_intervals)``.

    A sweep line counts the open intervals at each boundary and starts a new merged interval wherever none was open.
    Equal boundaries are aggregated before the shuffle and the sweep is partitioned by range, so no single task sorts
    all intervals for a key.
    """
    boundary_expr = f"stack(2, first_ds, 1, last_ds + {step}, -1) AS (_at, _change)"
    boundaries = intervals.where(_IS_VALID).selectExpr(*keys, boundary_expr)
    deltas = aggregate(
        boundaries,
        [*keys, "_at"],
        _opened="count_if(_change > 0)",
        _change="sum(_change)",
    )
    open_counts = add_running_total(deltas, keys, "_at", "_change", "_open")
    numbered = add_running_total(
        open_counts, keys, "_at", "int(_open = _change)", "_spell"
    )
    agg_exprs = {
        "first_ds": "min(_at)",
        "last_ds": f"max(_at) - {step}",
        "n_intervals": "sum(_opened)",
    }
    return aggregate(numbered, [*keys, "_spell"], **agg_exprs).drop("_spell")


def join_intervals(
    df: DataFrame, intervals: DataFrame, keys: Sequence[str], block_days: int = 32
) -> DataFrame:
    """Inner join each row to every interval that has the same ``keys`` and contains its ``ds``.

    Each interval is exploded into the blocks of days it overlaps. This turns the range join into an equi-join and
    distributes hot keys over time. It is cheapest when ``block_days`` is close to the typical interval length.
    """
    df_with_block = with_columns(df, _block=_block("ds", block_days))
    joined = df_with_block.join(
        _explode_to_blocks(intervals, block_days), [*keys, "_block"]
    )
    return joined.where("ds BETWEEN first_ds AND last_ds").drop("_block")


def flag_by_intervals(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, Sequence[str]],
    step: str = DAY,
    block_days: int = 32,
) -> DataFrame:
    """Add a 0/1 column per entry of ``flags``, indicating whether ``ds`` falls in an interval with one of its labels.

    ``intervals`` must have a ``label`` column. Overlaps never duplicate or drop rows, and a null time or key gives 0.
    Intervals are merged first, so each block holds at most one merged interval per label for every two steps.
    """
    merged = _explode_to_blocks(
        merge_intervals(intervals, [*keys, "label"], step), block_days
    )
    block_intervals = aggregate(
        merged,
        [*keys, "_block"],
        _spells="collect_list(struct(label, first_ds, last_ds))",
    )
    joined = with_columns(df, _block=_block("ds", block_days)).join(
        block_intervals, [*keys, "_block"], "left"
    )

    def build_flag(labels: Sequence[str]) -> str:
        condition = f"array_contains({literal(labels)}, x.label) AND ds BETWEEN x.first_ds AND x.last_ds"
        return f"int(exists(_spells, x -> {condition}) IS TRUE)"

    return with_columns(
        joined, **{name: build_flag(labels) for name, labels in flags.items()}
    ).select(*df.columns, *flags)


def _explode_to_blocks(intervals: DataFrame, block_days: int) -> DataFrame:
    blocks = f"explode(sequence({_block('first_ds', block_days)}, {_block('last_ds', block_days)}))"
    return with_columns(intervals.where(_IS_VALID), _block=blocks)


def _block(time_column: str, block_days: int) -> str:
    return f"unix_date(date({time_column})) div {block_days}"
