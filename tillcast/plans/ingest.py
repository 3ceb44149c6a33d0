"""Ingest the files that carts upload to the bucket and the calendar files maintained by head office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import sum_or_zero, to_euros
from tillcast.functions.parsing import parse_hour
from tillcast.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    is_in,
    over,
)
from tillcast.operators.cleaning import union_tables
from tillcast.operators.revenue import revenue_by_day
from tillcast.operators.series import upsample_ffill
from tillcast.session import resolve_output_dir
from tillcast.settings import SHOP_KEYS
from tillcast.sources.bucket import (
    IS_VALID_LINE,
    LINE_ERROR_STATUSES,
    profile_csv_files,
    parse_holiday_lines,
    indicator_readings,
    order_lines,
    read_order_folder,
    read_order_headers,
    read_uploaded_files,
)
from tillcast.sources.csv_files import read_csv_with_preamble, read_features, write_csv
from tillcast.sources.snapshots import write_snapshot
from tillcast.sources.tables import load_table

CALENDAR_SERIES = (
    "inflation_rate",
    "consumption_climate",
    "unemp_district",
    "unemp_centre",
)


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every line of the yearly order files, and return each with its status and typed values.

    Lines are written in a single pass to the ``order_lines`` snapshot, partitioned into ``outcome=accepted`` and
    ``outcome=quarantined``. Only quarantined rows keep the raw ``line``. A rerun overwrites both partitions together.
    """
    lines = order_lines(load_table(spark, data_dir, "bucket_files"))
    outcome = f"if({IS_VALID_LINE}, 'accepted', 'quarantined')"
    classified_lines = with_columns(
        lines, line=f"if({IS_VALID_LINE}, NULL, line)", outcome=outcome
    )
    snapshot = write_snapshot(
        classified_lines,
        f"{resolve_output_dir(spark, output_dir)}/order_lines",
        partition_by=["outcome"],
    )
    return snapshot.drop("line", "outcome")


def order_files_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate valid order lines into daily revenue per shop and write it as CSV to ``daily_revenue``."""
    lines = order_lines(load_table(spark, data_dir, "bucket_files")).where(
        IS_VALID_LINE
    )
    daily = revenue_by_day(lines, SHOP_KEYS, n_files="count(DISTINCT file_id)")
    return write_csv(daily, f"{resolve_output_dir(spark, output_dir)}/daily_revenue")


def revenue_from_order_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units, and line and file counts per shop, day and hour from ``<data_dir>/<shop_id>``.

    Each order file is parsed using its own header, so schemas may differ between files. Malformed lines and files are
    skipped, and lines without a parseable time are assigned to hour -1.
    """
    lines = read_order_folder(spark, data_dir).where(IS_VALID_LINE)
    hour_keys = [
        *SHOP_KEYS,
        "order_date AS ds",
        f"coalesce({parse_hour('order_time')}, -1) AS hour",
    ]
    file_totals = aggregate(
        lines,
        [*hour_keys, "file_id"],
        cents="sum(item_price)",
        n_lines="count(*)",
        units="sum(quantity)",
    )
    agg_exprs = {
        "y": to_euros("sum(cents)"),
        "n_lines": "sum(n_lines)",
        "n_files": "count(*)",
        "units": "sum(units)",
    }
    return aggregate(file_totals, [*SHOP_KEYS, "ds", "hour"], **agg_exprs)


def audit_order_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what ``revenue_from_order_folder`` accepts and rejects, and why, for each non-empty order file.

    ``lacks`` lists the known columns missing from the header; without ``date`` or ``item_price`` the whole file is
    rejected. ``n_shared_days`` counts days that also appear in another of the shop's files. If a day's times and prices
    match those in a file whose path sorts earlier, it is probably a duplicate upload, and ``resent_revenue`` reports
    the double-counted amount.

    Lines are pre-aggregated to one row per file and day in the scan stage, and days are compared by a checksum (the
    sum of their line hashes).
    """
    lines = with_columns(
        read_order_folder(spark, data_dir), lacks="array_join(lacks, ',')"
    )
    file_keys = [*SHOP_KEYS, "file_path", "lacks"]
    day_keys = [*SHOP_KEYS, "order_date"]
    status_counts = {
        f"n_{status}": f"count_if(status = '{status}')"
        for status in ("ok", *LINE_ERROR_STATUSES)
    }
    checksum = "sum(cast(xxhash64(order_time, item_price) AS decimal(20)))"
    daily_file_stats = with_columns(
        aggregate(
            lines,
            [*file_keys, "order_date"],
            **status_counts,
            cents="sum(item_price)",
            content=checksum,
        ),
        is_shared=f"n_ok > 0 AND count(*) {over(day_keys)} > 1",
        is_resent=f"n_ok > 0 AND row_number() {over([*day_keys, 'content'], 'file_path')} > 1",
    )
    return aggregate(
        daily_file_stats,
        file_keys,
        **{name: f"sum({name})" for name in status_counts},
        first_ds="min(order_date)",
        last_ds="max(order_date)",
        n_days="count(order_date)",
        revenue=to_euros(sum_or_zero("cents")),
        n_shared_days="count_if(is_shared)",
        resent_revenue=to_euros(sum_or_zero("cents", "is_resent")),
    )


def track_order_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift across each shop's order files under ``<data_dir>/<shop_id>``, ordered by year and path.

    ``added``, ``dropped`` and ``moved`` are ``;``-separated lists of the columns changed since the shop's previous
    file, and are null for its first. ``breaks_positions`` is true if a position present in both headers now holds a
    different column, which a positional reader would silently misread. Files whose first line contains no known column
    name are skipped.
    """
    previous_columns = f"lag(column_names) {over(SHOP_KEYS, 'year, file_path')}"
    has_moved = (
        "name -> array_position(before, name) != array_position(column_names, name)"
    )
    return with_columns(
        read_order_headers(spark, data_dir), before=previous_columns
    ).selectExpr(
        *SHOP_KEYS,
        "year",
        "file_path",
        "array_join(column_names, ';') AS header",
        "array_join(array_except(column_names, before), ';') AS added",
        "array_join(array_except(before, column_names), ';') AS dropped",
        f"array_join(filter(array_intersect(column_names, before), {has_moved}), ';') AS moved",
        "size(filter(column_names, (name, at) -> name != get(before, at))) > 0 AS breaks_positions",
    )


def ingest_holiday_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shop's holiday calendar. Dates with conflicting entries are treated as holidays."""
    lines = parse_holiday_lines(load_table(spark, data_dir, "bucket_files"))
    return aggregate(
        lines, [*SHOP_KEYS, "ds"], holiday="max(holiday)", n_lines="count(*)"
    )


def ingest_covariate_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load inflation, consumer climate and unemployment files into the long-format ``indicator_readings`` snapshot."""
    readings = indicator_readings(load_table(spark, data_dir, "bucket_files"))
    return write_snapshot(
        readings, f"{resolve_output_dir(spark, output_dir)}/indicator_readings"
    )


def covariate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each shop's daily holiday and indicator calendar using only ``<data_dir>/<shop_id>/<file_id>-<name>``.

    The calendar spans the first to the last date in the shop's files. Each indicator reading, including a null one, is
    forward-filled until the next, and the indicator is null outside its own date range. Readings for the same date are
    deduplicated by keeping the first in the file with the lowest ``file_id``. Malformed lines and files are skipped.
    """
    files = read_uploaded_files(spark, data_dir)
    readings = indicator_readings(files).where(is_in("series", CALENDAR_SERIES))
    first_reading_exprs = {
        name: f"min(struct(file_id, line_no, column_no, reading)) FILTER (WHERE series = '{name}')"
        for name in CALENDAR_SERIES
    }
    sparse_calendar = aggregate(
        union_tables([parse_holiday_lines(files), readings]),
        [*SHOP_KEYS, "ds"],
        flag="max(holiday)",
        **first_reading_exprs,
    )
    date_ranges = sparse_calendar.selectExpr(
        *SHOP_KEYS,
        "ds AS listed_on",
        "flag",
        f"coalesce(date_sub(lead(ds) {over(SHOP_KEYS, 'ds')}, 1), ds) AS until",
        *(
            f"(last({name}) IGNORE NULLS {over(SHOP_KEYS, 'ds', CUMULATIVE_FRAME)}).reading AS {name}"
            for name in CALENDAR_SERIES
        ),
        *(
            f"max(if({name} IS NULL, NULL, ds)) {over(SHOP_KEYS)} AS {name}_end"
            for name in CALENDAR_SERIES
        ),
    )
    return with_columns(
        date_ranges, ds="explode(sequence(listed_on, until))"
    ).selectExpr(
        *SHOP_KEYS,
        "ds",
        "if(ds = listed_on, coalesce(flag, 0), 0) AS holiday",
        *(f"if(ds <= {name}_end, {name}, NULL) AS {name}" for name in CALENDAR_SERIES),
    )


def chain_calendar(
    spark: SparkSession, data_dir: str, title_lines: int = 1
) -> DataFrame:
    """Load the chain-wide ``holiday``, ``inflation_rate`` and ``consumption_climate`` per date from head office files.

    ``data_dir`` must contain ``holidays.csv``, with ``title_lines`` lines before its header, and one CSV file named
    after each of the two indicators. Consumer climate is forward-filled between readings.
    """
    holidays = read_csv_with_preamble(
        spark, f"{data_dir}/holidays.csv", "ds date, holiday int", skip=title_lines
    )
    inflation, climate = (
        read_features(spark, f"{data_dir}/{name}.csv", f"ds date, {name} double")
        for name in CALENDAR_SERIES[:2]
    )
    climate = aggregate(
        climate.where("ds IS NOT NULL"),
        ["ds"],
        consumption_climate="max(consumption_climate)",
    )
    covariates = union_tables([holidays, inflation, upsample_ffill(climate)]).where(
        "ds IS NOT NULL"
    )
    indicator_exprs = {name: f"max({name})" for name in CALENDAR_SERIES[:2]}
    return aggregate(
        covariates, ["ds"], holiday="coalesce(max(holiday), 0)", **indicator_exprs
    )


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file in the bucket with its separator, columns, and total and ragged row counts."""
    return profile_csv_files(load_table(spark, data_dir, "bucket_files"))
