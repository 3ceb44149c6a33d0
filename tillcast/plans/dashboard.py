"""Dashboard tables for a given day: each shop's hourly forecast, 16-day forecast and revenue breakdown.

A day's tables are versioned together under ``<output_dir>/<day>/<version number>-<cache key>``. A version is published
atomically once all its tables are complete, so readers never see a mix of old and new tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate, literal
from tillcast.models.spec import MAIN
from tillcast.operators.cleaning import union_tables
from tillcast.operators.revenue import (
    revenue_by_calendar_labels,
    rollup_calendar_revenue,
    preaggregate_lines,
)
from tillcast.plans.forecasts import DailyForecastInputs, build_published_forecast
from tillcast.plans.hourly import HourlySetup, published_hours
from tillcast.session import resolve_output_dir
from tillcast.settings import REPORT_END, REPORT_START, SHOP_KEYS, SUMMER_ORIGIN
from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.snapshots import (
    run_cached_query,
    compute_cache_key,
    read_latest_snapshot,
)
from tillcast.sources.tables import validate_table_schemas, load_table

INPUTS = (
    "till_lines",
    "shops",
    "weather_history",
    "weather_forecasts",
    "holidays",
    "inflation",
)
TABLES = (
    "daily_forecast",
    "hourly_forecast",
    "revenue_breakdown",
    "shop_status",
    "closed_shops",
)

_PUBLISHED = "_PUBLISHED"


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    day: date = SUMMER_ORIGIN,
    output_dir: str | None = None,
    rebuild: bool = False,
    start: date = REPORT_START,
    end: date | None = None,
    require_open: bool = True,
) -> DataFrame:
    """Publish the dashboard for a day and return a per-shop summary of the stored tables.

    The breakdown covers ``start`` to ``end``, by default at least through the end of the day's year. Future dates
    require ``require_open=False``. The summary comes from a second run on the same directory, so it reflects what later
    runs and readers will see. A published version is reused unless ``rebuild`` is set or the arguments differ.
    """
    output_path = resolve_output_dir(spark, output_dir)
    publish_dashboard(
        spark, data_dir, output_path, day, rebuild, start, end, require_open
    )
    tables = publish_dashboard(
        spark, data_dir, output_path, day, False, start, end, require_open
    )
    summary_dfs = [
        tables["shop_status"],
        tables["daily_forecast"].selectExpr(
            *SHOP_KEYS,
            "'daily' AS part",
            f"if(ds = {literal(day)}, yhat, NULL) AS amount",
        ),
        tables["hourly_forecast"].selectExpr(
            *SHOP_KEYS, "'hourly' AS part", "yhat AS amount"
        ),
        tables["revenue_breakdown"].selectExpr(
            *SHOP_KEYS, "'breakdown' AS part", "if(depth = 0, revenue, NULL) AS amount"
        ),
    ]
    return aggregate(
        union_tables(summary_dfs),
        SHOP_KEYS,
        status="max(status)",
        **{
            f"n_{part}": f"count_if(part = '{part}')"
            for part in ("daily", "hourly", "breakdown")
        },
        total_revenue="sum(amount) FILTER (WHERE part = 'breakdown')",
        day_prediction="sum(amount) FILTER (WHERE part = 'daily')",
        hours_prediction="sum(amount) FILTER (WHERE part = 'hourly')",
    )


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    day: date,
    rebuild: bool = False,
    start: date = REPORT_START,
    end: date | None = None,
    require_open: bool = True,
) -> dict[str, DataFrame]:
    """Complete, publish and return the day's latest version, or a new one if ``rebuild`` is set or arguments differ.

    Till lines are scanned once into hourly aggregates that are stored with the version. A restarted run reuses those
    aggregates and computes only the missing tables.
    """
    end = end or max(REPORT_END, date(day.year, 12, 31))
    day_dir = HadoopDirectory(spark, f"{output_dir}/{day}")
    cache_key = compute_cache_key(data_dir, start, end, require_open)
    latest_version = max(_list_editions(day_dir), default="000000")
    if rebuild or not latest_version.endswith(cache_key):
        latest_version = f"{int(latest_version[:6]) + 1:06}-{cache_key}"
    version_dir = HadoopDirectory(spark, day_dir.child(latest_version))

    @cache
    def get_or_build_table(name: str) -> DataFrame:
        return run_cached_query(spark, builders[name], version_dir.child(name))[0]

    @cache
    def get_daily_inputs() -> DailyForecastInputs:
        return DailyForecastInputs.prepare(
            spark,
            data_dir,
            MAIN.features,
            [day],
            require_open,
            get_or_build_table("sales"),
        )

    builders: dict[str, Callable[[], DataFrame]] = {
        "sales": lambda: preaggregate_lines(
            load_table(spark, data_dir, "till_lines"), SHOP_KEYS
        ),
        "daily_forecast": lambda: build_published_forecast(get_daily_inputs()),
        "hourly_forecast": lambda: published_hours(
            HourlySetup.prepare(
                spark, data_dir, day, require_open, get_or_build_table("sales")
            )
        ),
        "revenue_breakdown": lambda: rollup_calendar_revenue(
            revenue_by_calendar_labels(get_daily_inputs().days, SHOP_KEYS, start, end),
            SHOP_KEYS,
        ),
        "shop_status": lambda: get_daily_inputs().assessed.select(*SHOP_KEYS, "status"),
        "closed_shops": lambda: get_or_build_table("shop_status").where(
            "status = 'closed'"
        ),
    }
    if not version_dir.has(_PUBLISHED):
        validate_table_schemas(spark, data_dir, INPUTS)
        for name in TABLES:
            get_or_build_table(name)
        version_dir.create_text(_PUBLISHED, "")
    return {name: get_or_build_table(name) for name in TABLES}


def read_dashboard(
    spark: SparkSession, output_dir: str, day: date
) -> dict[str, DataFrame] | None:
    """Return the tables of the day's latest published version, keyed by name, or None if nothing is published."""
    day_dir = HadoopDirectory(spark, f"{output_dir}/{day}")
    for version in reversed(_list_editions(day_dir)):
        if day_dir.has(f"{version}/{_PUBLISHED}"):
            return {
                name: read_latest_snapshot(spark, day_dir.child(f"{version}/{name}"))
                for name in TABLES
            }
    return None


def _list_editions(day_dir: HadoopDirectory) -> list[str]:
    return [name for name in day_dir.names() if name[:6].isdigit()]
