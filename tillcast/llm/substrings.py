"""Removing every later occurrence of a repeated passage, behind a count-min prefilter.

Most windows of a corpus occur once, and grouping them all would shuffle several times the text. So the corpus is dealt
into blocks, each block sketches its windows, and the sketches are merged. A second pass groups only the windows whose
estimate is two or more. An estimate is never too low, so no repeat is lost, and one that is too high costs only work.

The sketch widens with the corpus and is merged shard by shard. Nothing is broadcast or collected, and all passes read
one and the same shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from tillcast.functions.sql import aggregate, with_columns, quoted
from tillcast.llm.kernels.count_min import (
    GAP_BYTES,
    REPEATED,
    CountMinSketch,
    merge_shard_counters,
)
from tillcast.llm.kernels.windows import WordWindows
from tillcast.llm.texts import iter_chunk_slices
from tillcast.operators.cleaning import union_tables
from tillcast.session import get_task_count

WINDOW_WORDS = 20

_ADDED_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start: bigint, end: bigint>>",
}
_HASH_BITS = 62
_BLOCKS_PER_TASK = 32
# A window's ``spot`` is its block times this, plus its number in the block.
_POSITIONS_PER_BLOCK = 1 << 32


@dataclass(frozen=True)
class PrefilterConfig:
    """The sizes of the sketch and of the blocks. They change the cost, never the result.

    Each of the sketch's ``depth`` rows has ``counters_per_byte`` counters per byte of text. By default that lets one
    in 200 single windows of ordinary prose through. A task needs about 25 times ``block_bytes`` of memory. Larger
    blocks list more counters per shuffled row, so give corpora of many terabytes as much as the executors allow.
    """

    depth: int = 2
    counters_per_byte: float = 2.0
    block_bytes: int = 8 << 20


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    prefilter: PrefilterConfig = PrefilterConfig(),
) -> DataFrame:
    """``docs``, which has ``doc_id`` and ``text``, without the words of any window that also starts earlier.

    Words are what ASCII white space separates, and a window is ``window_words`` consecutive words of one text. Earlier
    means in a document with a smaller id, or further ahead in the same one. Windows are judged on the input, and are
    equal if the 128-bit BLAKE2 digests of their words are. The remaining words keep their white space.

    Every row comes back, with ``n_words``, ``n_removed``, and the ``removed`` runs as word numbers from 0, the end
    excluded. These replace columns of the same names; all others are kept. A null text stays null and has no words,
    and a text shorter than a window loses none. Null ids come first. Rows that share an id count as separate documents
    in a fixed order, so of equal rows one keeps its words. An empty table gives an empty one. No text is cut into
    pieces, so each must fit into a task.
    """
    passes = _CorpusPasses.over(docs, window_words, prefilter)
    merged = passes.merged_sketches()
    cut = passes.cut(
        union_tables(
            [merged, _find_first_occurrences(passes.suspects(merged), window_words)]
        )
    )
    kept = {
        name: f"row.{quoted(name)}"
        for name in docs.columns
        if name.lower() not in _ADDED_COLUMN_TYPES
    }
    kept["text"] = "if(row.text, string(content), NULL)"
    return cut.selectExpr(
        *(f"{value} AS {quoted(name)}" for name, value in kept.items()),
        *_ADDED_COLUMN_TYPES,
    )


def find_candidate_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    prefilter: PrefilterConfig = PrefilterConfig(),
) -> DataFrame:
    """``(doc_id, start)`` of the windows that pass the prefilter: all repeated ones, and the false alarms."""
    passes = _CorpusPasses.over(docs, window_words, prefilter)
    last = f"start + octet_length(words) - octet_length(replace(string(words), ' ')) - {window_words}"
    return passes.suspects(passes.merged_sketches()).selectExpr(
        "doc_id", f"explode(sequence(start, {last})) AS start"
    )


def _find_first_occurrences(suspects: DataFrame, window_words: int) -> DataFrame:
    """``(block, window)`` of the earliest among each group of equal suspected windows.

    Of equal passages only the earliest can hold such a window, so those are grouped before they are cut into windows.
    Both steps are partial aggregates, which leave one row per task of anything that has very many copies.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["words"])
        ):
            windows = WordWindows(passages["words"].to_pylist(), window_words)
            (high, low), (owners, starts) = windows.digests().T, windows.locate(
                windows.all
            )
            spots = passages["spot"].to_numpy()[owners] + starts
            yield pa.record_batch(
                {
                    "doc_id": passages["doc_id"].take(owners),
                    "spot": spots,
                    "high": high,
                    "low": low,
                }
            )

    earliest = "min(struct(doc_id, spot))"
    schema = StructType(
        [
            suspects.schema["doc_id"],
            *StructType.fromDDL("spot bigint, high bigint, low bigint"),
        ]
    )
    windows = (
        aggregate(suspects, ["words"], first=earliest)
        .select("first.*", "words")
        .mapInArrow(digest, schema)
    )
    firsts = aggregate(windows, ["high", "low"], first=earliest)
    return firsts.selectExpr(
        f"int(first.spot div {_POSITIONS_PER_BLOCK}) AS block",
        f"first.spot % {_POSITIONS_PER_BLOCK} AS window",
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """What a task does with one block of rows."""

    window_words: int
    count_min: CountMinSketch

    def sketch(self, rows: pa.Table) -> pa.Table:
        sketch = self.count_min.sketch(self._read(rows)[1].hashes())
        return sketch.append_column("block", pa.repeat(rows["block"][0], len(sketch)))

    def suspects(self, rows: pa.Table, merged: pa.Table) -> pa.Table:
        rows, windows = self._read(rows)
        firsts, words = windows.passages(self._estimated_repeated(windows, merged))
        (owners, starts), spots = (
            windows.locate(firsts),
            rows["block"][0].as_py() * _POSITIONS_PER_BLOCK + firsts,
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(owners),
                "spot": spots,
                "start": starts,
                "words": words,
            }
        )

    def cut(self, rows: pa.Table, findings: pa.Table) -> pa.Table:
        rows, windows = self._read(rows)
        suspects = self._estimated_repeated(
            windows, findings.filter(findings["shard"].is_valid())
        )
        later = suspects[
            ~np.isin(suspects, findings["window"].drop_null().to_numpy(), kind="table")
        ]
        return pa.table({"row": rows["row"], **windows.without(later)})

    def _estimated_repeated(self, windows: WordWindows, merged: pa.Table) -> np.ndarray:
        return windows.all[
            self.count_min.estimates(windows.hashes(), merged) == REPEATED
        ]

    def _read(self, rows: pa.Table) -> tuple[pa.Table, WordWindows]:
        """Rows arrive in any order. Sorted, they give their windows the same numbers in every pass and every retry."""
        rows = rows.sort_by([("row_hash", "ascending"), ("doc_id", "ascending")])
        return rows, WordWindows(rows["content"].to_pylist(), self.window_words)


@dataclass(frozen=True)
class _CorpusPasses:
    """The passes over a corpus that has been dealt into blocks."""

    rows: DataFrame
    n_blocks: int
    task: _BlockProcessor

    @classmethod
    def over(
        cls, docs: DataFrame, window_words: int, prefilter: PrefilterConfig
    ) -> _CorpusPasses:
        """Blocks are ranges of a hash of id and text, so copies, sources and repeated ids all spread evenly."""
        if window_words < 1:
            raise ValueError("A window needs at least one word")
        n_bytes = docs.selectExpr(
            "coalesce(sum(octet_length(text)), 0) + count(*)"
        ).first()[0]
        n_blocks = max(
            ceil(n_bytes / prefilter.block_bytes), get_task_count(docs.sparkSession)
        )
        others = ", ".join(quoted(name) for name in docs.columns if name != "text")
        rows = docs.selectExpr(
            "doc_id",
            "coalesce(binary(text), X'') AS content",
            f"struct(text IS NOT NULL AS text, {others}) AS row",
            f"shiftrightunsigned(xxhash64(doc_id, text), {64 - _HASH_BITS}) AS row_hash",
        )
        count_min = CountMinSketch(
            ceil(n_bytes * prefilter.counters_per_byte) + 1, prefilter.depth, n_blocks
        )
        blocks = with_columns(
            rows, block=f"int(row_hash div {2**_HASH_BITS // n_blocks + 1})"
        )
        return cls(blocks, n_blocks, _BlockProcessor(window_words, count_min))

    def merged_sketches(self) -> DataFrame:
        """``(block, shard, totals)``: the corpus-wide totals of the counters that each block has raised."""
        task = self.task

        def merge(shard: pa.Table) -> pa.Table:
            return shard.select(["block", "shard"]).append_column(
                "totals", merge_shard_counters(shard)
            )

        schema = (
            f"shard int, counts binary, {' binary, '.join(GAP_BYTES)} binary, block int"
        )
        sketches = self._grouped(self.rows).applyInArrow(
            lambda rows: task.sketch(rows), schema
        )
        return self._grouped(sketches, "shard").applyInArrow(
            merge, "block int, shard int, totals binary"
        )

    def suspects(self, merged: DataFrame) -> DataFrame:
        """The ``words`` of every run of windows that are estimated to be repeated, and where it starts."""
        task = self.task
        schema = self._schema(
            "doc_id", {"spot": "bigint", "start": "bigint", "words": "binary"}
        )
        both = self._grouped(self.rows).cogroup(self._grouped(merged))
        return both.applyInArrow(lambda rows, own: task.suspects(rows, own), schema)

    def cut(self, findings: DataFrame) -> DataFrame:
        """Every row without its suspects, except for those that ``findings`` lists as first occurrences."""
        task = self.task
        schema = self._schema("row", {"content": "binary", **_ADDED_COLUMN_TYPES})
        both = self._grouped(self.rows).cogroup(self._grouped(findings))
        return both.applyInArrow(lambda rows, own: task.cut(rows, own), schema)

    def _grouped(self, df: DataFrame, key: str = "block") -> GroupedData:
        n_tasks = max(
            ceil(self.n_blocks / _BLOCKS_PER_TASK), get_task_count(df.sparkSession)
        )
        return df.repartitionById(n_tasks, key).groupBy(key)

    def _schema(self, kept: str, added: dict[str, str]) -> StructType:
        fields = StructType.fromDDL(
            ", ".join(f"{quoted(name)} {kind}" for name, kind in added.items())
        )
        return StructType([self.rows.schema[kept], *fields])
