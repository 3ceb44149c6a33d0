"""Streaming job that updates a materialized view from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.merge_table import PERIOD
from tillcast.sources.snapshots import compute_cache_key
from tillcast.sources.tables import load_table
from tillcast.streaming.revenue import DailyRevenueView, HourlyFeatureView
from tillcast.streaming.views import read_upload_stream
from tillcast.streaming.weather import LatestForecastView, NoonWeatherView

# View name -> (view class, streaming input table, static input tables).
VIEWS = {
    "daily_revenue": (DailyRevenueView, "till_lines", ()),
    "hourly_features": (HourlyFeatureView, "till_lines", ("shops", "weather_history")),
    "daily_weather": (NoonWeatherView, "weather_history", ()),
    "latest_weather_forecast": (LatestForecastView, "weather_forecasts", ()),
}


def follow_uploads(
    spark: SparkSession,
    data_dir: str,
    view: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    period: str = PERIOD,
) -> DataFrame:
    """Merge Parquet files arriving in ``landing_dir`` into a materialized view in ``output_dir``, and return its rows.

    ``view`` is ``daily_revenue``, ``hourly_features``, ``daily_weather`` or ``latest_weather_forecast``. The job stops
    once all available files are processed, unless ``every`` sets a trigger interval such as ``5 minutes``. It resumes
    from the checkpoint for that landing directory. ``period`` sets a new table's storage and compaction granularity.
    """
    if view not in VIEWS:
        raise ValueError(f"Unknown view {view}; choose from {', '.join(VIEWS)}")
    view_cls, stream_table, static_tables = VIEWS[view]
    target_view = view_cls(
        spark,
        output_dir,
        *(load_table(spark, data_dir, name) for name in static_tables),
        period,
    )
    uploads = read_upload_stream(spark, stream_table, landing_dir, files_per_batch)
    target_view.follow(
        uploads, every, compute_cache_key(HadoopDirectory(spark, landing_dir).uri)
    ).awaitTermination()
    return target_view.read()
