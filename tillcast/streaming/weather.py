"""Incremental weather views. Rows are deduplicated by column values, never by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import aggregate
from tillcast.operators.weather import normalize_hourly_forecasts, get_noon_readings
from tillcast.settings import DAILY_WEATHER, HOURLY_WEATHER, LOCATION
from tillcast.sources.merge_table import PERIOD, MergeTable
from tillcast.streaming.views import IncrementalView

_KEYS = (*LOCATION, "ds")
_LATEST_ISSUE_AGGS = {
    name: f"max_by({name}, issued_at)" for name in ("issued_at", *HOURLY_WEATHER)
}


class NoonWeatherView(IncrementalView):
    """The noon reading with the lowest ``reading_id`` per location and day, built from weather observations."""

    def __init__(self, spark: SparkSession, path: str, period: str = PERIOD):
        weather_ddl = ", ".join(f"{name} double" for name in DAILY_WEATHER)
        schema = f"location_id bigint, ds date, reading_id bigint, {weather_ddl}, n_noon bigint"
        first_reading_aggs = {
            name: f"min_by({name}, reading_id)"
            for name in ("reading_id", *DAILY_WEATHER)
        }
        self.table = MergeTable(
            spark,
            path,
            schema,
            _KEYS,
            first_reading_aggs | {"n_noon": "sum(n_noon)"},
            period,
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        return get_noon_readings(df).select(
            *_KEYS, "reading_id", *DAILY_WEATHER, "n_noon"
        )


class LatestForecastView(IncrementalView):
    """The most recently issued weather forecast per location and hour, built from raw forecast rows."""

    def __init__(self, spark: SparkSession, path: str, period: str = PERIOD):
        weather_ddl = ", ".join(f"{name} double" for name in HOURLY_WEATHER)
        schema = f"location_id bigint, ds timestamp_ntz, issued_at timestamp_ntz, {weather_ddl}"
        self.table = MergeTable(spark, path, schema, _KEYS, _LATEST_ISSUE_AGGS, period)

    def summarize(self, df: DataFrame) -> DataFrame:
        return aggregate(normalize_hourly_forecasts(df), _KEYS, **_LATEST_ISSUE_AGGS)
