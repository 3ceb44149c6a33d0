"""A persisted aggregate table with exactly-once batch merges.

Each batch is a Parquet snapshot named after its source and batch ID, so Spark's success marker is the only commit
record. Reads run a ``groupBy`` over those snapshots. To keep reads cheap, batches are periodically compacted into one
snapshot per period, which records the batches it includes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.operators.cleaning import union_tables
from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.snapshots import (
    compute_cache_key,
    find_latest_attempt,
    read_latest_snapshot,
    write_snapshot,
)

PERIOD = "month"
COMPACT_AFTER = 32


class MergeTable:
    """A Parquet table keyed by ``keys``, which must include the non-null time column ``ds``.

    ``combine`` maps each non-key column to the associative aggregate that merges rows with the same key. After every
    ``compact_after`` batches from a source, the affected periods (``week``, ``month``, ``quarter`` or ``year``) are
    rewritten. A job can be interrupted at any point and rerun. Only one job may write at a time; nothing is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, str],
        period: str = PERIOD,
        compact_after: int = COMPACT_AFTER,
    ):
        if period not in ("year", "quarter", "month", "week"):
            raise ValueError(f"Unknown period: {period}")
        self.spark, self.path = spark, path.rstrip("/")
        if HadoopDirectory(spark, self.path).has("commits"):
            raise ValueError(
                f"{self.path} was written by an earlier version; build the table anew in another folder"
            )
        self._schema = schema
        self._keys = keys
        self._combine = combine
        self._compact_after = compact_after
        self._batches, self._named, self._periods = (
            f"{self.path}/{subdir}" for subdir in ("batches", "named", f"{period}s")
        )
        self._folded = f"{self.path}/folded_into_{period}s"
        self._period = f"string(trunc(date(ds), {literal(period)}))"

    def read(self) -> DataFrame:
        """Return the merged rows of all committed batches. Periods unaffected by newer batches are not shuffled."""
        delta_df = self._rows(
            [*self._unfolded().values(), *self._newest(self._named).values()]
        ).where("ds IS NOT NULL")
        period_paths = self._newest(self._periods)
        affected_paths = [
            period_paths.pop(p)
            for p in (self._periods_of(delta_df) if period_paths else ())
            if p in period_paths
        ]
        unaffected_df = (
            self._rows(period_paths.values()).where("_batch IS NULL").drop("_batch")
        )
        return unaffected_df.unionByName(self._combined(delta_df, affected_paths))

    def merge(self, batch: DataFrame, source: str, batch_id: int) -> bool:
        """Upsert a batch. If it has already been applied, skip it and return False.

        Batch IDs are scoped to their ``source``.
        """
        name = f"{compute_cache_key(source)}-{batch_id}"
        if find_latest_attempt(self.spark, f"{self._batches}/{name}"):
            return False
        write_snapshot(
            with_columns(batch, _batch=literal(name)), f"{self._batches}/{name}"
        )
        if (batch_id + 1) % self._compact_after == 0:
            self.compact()
        return True

    def put(self, batch: DataFrame, name: str, checksum: str) -> bool:
        """Add or replace a named batch. Intended for a few large batches that may be redelivered with different rows.

        If ``checksum`` is unchanged, skip the batch and return False; otherwise replace the previous version. Named
        batches are never compacted, so they stay replaceable. Once numbered batches have been merged, a new or changed
        named batch is rejected, because they may already contain the same rows.
        """
        path = f"{self._named}/{compute_cache_key(name)}"
        existing_df = read_latest_snapshot(self.spark, path)
        if (
            existing_df is not None
            and not existing_df.where(f"_batch = {literal(checksum)}").isEmpty()
        ):
            return False
        if HadoopDirectory(self.spark, self._batches).names():
            raise ValueError(
                f"Batch {name} is new or has changed, but a stream may already have delivered its rows"
            )
        write_snapshot(union_tables([batch, self._listing([checksum])]), path)
        return True

    def compact(self) -> None:
        """Compact pending batches into their period snapshots. Readers see the same rows at every step."""
        batch_paths = self._unfolded()
        period_paths = self._newest(self._periods)
        delta_df = self._rows(batch_paths.values())
        for period in self._periods_of(delta_df):
            period_df = delta_df.where(f"{self._period} = '{period}'")
            base_paths = [period_paths[period]] if period in period_paths else []
            manifest = aggregate(
                period_df.union(self._rows(base_paths)).where("_batch IS NOT NULL"),
                ["_batch"],
                ds="min(ds)",
            )
            write_snapshot(
                union_tables([self._combined(period_df, base_paths), manifest]),
                f"{self._periods}/{period}",
            )
        write_snapshot(
            self._listing([*self._folded_names(), *batch_paths]), self._folded
        )

    def _combined(self, delta_df: DataFrame, base_paths: Sequence[str]) -> DataFrame:
        """Merge new rows with the given period snapshots, skipping any an interrupted compaction already merged."""
        if base_paths:
            base_df, delta_df = (
                with_columns(df, _period=self._period)
                for df in (self._rows(base_paths), delta_df)
            )
            unmerged_df = delta_df.join(
                base_df.where("_batch IS NOT NULL"), ["_batch", "_period"], "left_anti"
            )
            delta_df = base_df.where("_batch IS NULL").unionByName(unmerged_df)
        return aggregate(delta_df, self._keys, **self._combine)

    def _unfolded(self) -> dict[str, str]:
        return self._newest(self._batches, self._folded_names())

    def _folded_names(self) -> set[str]:
        """Return the names of fully compacted batches. This manifest is only an optimization to avoid reading them."""
        manifest = read_latest_snapshot(self.spark, self._folded)
        return set() if manifest is None else {name for (name,) in manifest.collect()}

    def _newest(self, path: str, skip: Iterable[str] = ()) -> dict[str, str]:
        names = sorted(set(HadoopDirectory(self.spark, path).names()).difference(skip))
        return {
            name: attempt_path
            for name in names
            if (attempt_path := find_latest_attempt(self.spark, f"{path}/{name}"))
        }

    def _periods_of(self, rows: DataFrame) -> list[str]:
        return sorted(rows.selectExpr(f"collect_set({self._period})").first()[0])

    def _rows(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(f"{self._schema}, _batch string").parquet(*paths)

    def _listing(self, names: Sequence[str]) -> DataFrame:
        return self.spark.sql(
            f"SELECT explode({literal(names)}::array<string>) AS _batch"
        )
