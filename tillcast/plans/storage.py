"""Jobs that persist revenue tables: a warehouse load, a query cache and an incremental merge."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import between_dates
from tillcast.functions.numeric import sum_or_zero, to_euros
from tillcast.functions.sql import aggregate, with_columns, literal
from tillcast.session import materialize, resolve_output_dir
from tillcast.settings import REPORT_END, REPORT_START, SHOP_KEYS
from tillcast.sources.mirror import MONTH, MonthlyPartitionedMirror
from tillcast.sources.snapshots import run_cached_query
from tillcast.sources.tables import SCHEMAS, load_table, get_table_path
from tillcast.sources.warehouse import TableLayout, read_table, write_table
from tillcast.streaming.revenue import DailyRevenueView


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each shop's revenue in cents, pivoted by year, to a warehouse table and return its contents.

    Uploads from the last report year (``recent``) are written first as a preview. Earlier uploads (``history``) then
    overwrite the table, and the recent batch is appended. A unique name is generated if ``table`` is omitted.
    """
    table = table or f"yearly_revenue_{uuid.uuid4().hex}"
    location = f"{resolve_output_dir(spark, output_dir)}/{table}"
    is_history_expr = f"uploaded_at < TIMESTAMP_NTZ '{REPORT_END.year}-01-01' AS batch"
    yearly_aggs = {
        str(year): sum_or_zero(
            "item_price",
            where=between_dates("order_date", date(year, 1, 1), date(year, 12, 31)),
        )
        for year in range(REPORT_START.year, REPORT_END.year + 1)
    }
    lines = load_table(spark, data_dir, "till_lines").where(
        between_dates("order_date", REPORT_START, REPORT_END)
    )
    batches = materialize(
        with_columns(
            aggregate(lines, [is_history_expr, *SHOP_KEYS], **yearly_aggs),
            batch="if(batch, 'history', 'recent')",
        )
    )
    for batch_name, overwrite in (
        ("recent", True),
        ("history", True),
        ("recent", False),
    ):
        write_table(
            batches.where(f"batch = '{batch_name}'"), table, overwrite, location
        )
    return read_table(spark, table)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, line count and trading days by shop and calendar month."""
    lines = load_table(spark, data_dir, "till_lines").where("order_date IS NOT NULL")
    return aggregate(
        aggregate(
            lines,
            [*SHOP_KEYS, "order_date"],
            cents="sum(item_price)",
            n_lines="count(*)",
        ),
        [*SHOP_KEYS, "trunc(order_date, 'month') AS month_start"],
        revenue=to_euros(sum_or_zero("cents")),
        n_lines="sum(n_lines)",
        n_days="count(*)",
    )


def cached_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Warm the ``monthly_revenue`` cache, then query it again and return the result with a ``from_cache`` flag.

    The result is recomputed if a till lines file was added, modified or deleted, or if ``refresh`` is set.
    """
    cache_dir = f"{resolve_output_dir(spark, output_dir)}/monthly_revenue"
    input_paths = [get_table_path(data_dir, "till_lines")]
    query = partial(monthly_revenue, spark, data_dir)
    run_cached_query(spark, query, cache_dir, refresh, input_paths)
    result, from_cache = run_cached_query(spark, query, cache_dir, inputs=input_paths)
    return with_columns(result, from_cache=literal(from_cache))


def refresh_sales_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    location: str | None = None,
    n_buckets: int = TableLayout.n_buckets,
) -> DataFrame:
    """Incrementally sync ``table`` with the till lines Parquet files under ``data_dir`` and return monthly totals.

    Only month partitions affected by added, modified or deleted files are reloaded. A new table is created under
    ``location`` (default: the warehouse directory), partitioned by month and bucketed by shop.
    """
    mirror = MonthlyPartitionedMirror(
        spark, data_dir, SCHEMAS["till_lines"], "order_date", table
    )
    mirror.create(
        location or spark.conf.get("spark.sql.warehouse.dir"), *SHOP_KEYS, n_buckets
    )
    mirror.refresh()
    aggs = {"revenue": to_euros(sum_or_zero("item_price")), "n_lines": "count(*)"}
    # Grouping by the bucket column scans each bucket in one task, however large. A struct key lets Spark split by size.
    keyed = with_columns(
        read_table(spark, table), _key=f"struct({', '.join(SHOP_KEYS)}, {MONTH})"
    )
    monthly_totals = aggregate(
        keyed, ["_key"], **aggs, loaded_in_run="max(loaded_in_run)"
    )
    return monthly_totals.select("_key.*", *aggs, "loaded_in_run")


def merge_late_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored ``daily_revenue`` table with one batch per upload year, oldest first, and return it.

    Late-arriving lines are added to existing daily totals. All batches come from a single scan. Per-batch checksums
    make writes idempotent: an unchanged batch is skipped (as when the latest one is replayed at the end), and a changed
    batch replaces its previous version. ``follow_uploads`` can then stream later lines into the table. Once it has, a
    changed batch raises an error, because the stream may have ingested the same lines.
    """
    view = DailyRevenueView(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_revenue"
    )
    lines = with_columns(
        load_table(spark, data_dir, "till_lines"), upload_year="year(uploaded_at)"
    )
    changes = materialize(view.summarize(lines, "upload_year"))
    content_hash_expr = f"bit_xor(xxhash64({', '.join(changes.columns)}))"
    batches = aggregate(
        changes,
        ["upload_year"],
        checksum=f"concat_ws(' ', sum(n_lines), sum(cents), {content_hash_expr})",
    )
    batches = sorted(batches.collect())
    for year, checksum in batches + batches[-1:]:
        view.table.put(
            changes.where(f"upload_year = {year}").drop("upload_year"),
            f"uploads of {year}",
            checksum,
        )
    return view.read().select(
        *SHOP_KEYS, "ds", "y", "n_lines", "n_batches", "last_upload"
    )
