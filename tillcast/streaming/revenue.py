"""Incremental revenue views over till lines. Amounts are stored in cents so that sums across batches are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import to_cents, to_euros
from tillcast.functions.sql import with_columns
from tillcast.operators.revenue import (
    IS_REGULAR_DAY,
    filter_regular_hours,
    revenue_by_day,
    revenue_by_hour,
)
from tillcast.operators.weather import (
    join_hourly_weather,
    build_hourly_weather_features,
)
from tillcast.settings import LOCATION, SHOP_KEYS
from tillcast.sources.merge_table import PERIOD, MergeTable
from tillcast.streaming.views import IncrementalView

_KEYS = (*SHOP_KEYS, "ds")


class DailyRevenueView(IncrementalView):
    """Daily revenue per shop, with days suitable for training flagged as ``in_range``."""

    def __init__(self, spark: SparkSession, path: str, period: str = PERIOD):
        schema = "shop_id bigint, ds date, cents bigint, n_lines bigint, n_batches bigint, last_upload timestamp_ntz"
        merge_aggs = {
            name: f"sum({name})" for name in ("cents", "n_lines", "n_batches")
        }
        merge_aggs["last_upload"] = "max(last_upload)"
        self.table = MergeTable(spark, path, schema, _KEYS, merge_aggs, period)

    def summarize(self, df: DataFrame, *batch_keys: str) -> DataFrame:
        """Aggregate till lines by shop and day. Pass ``batch_keys`` to aggregate batches separately in one pass."""
        daily_df = revenue_by_day(
            df, [*SHOP_KEYS, *batch_keys], last_upload="max(uploaded_at)"
        )
        return with_columns(_convert_to_cents(daily_df), n_batches="1L")

    def read(self) -> DataFrame:
        return with_columns(
            _convert_to_euros(self.table.read()), in_range=IS_REGULAR_DAY
        )


class HourlyFeatureView(IncrementalView):
    """Hourly training features: revenue for regular trading hours joined with observed weather.

    Hours above the outlier threshold are stored and only filtered out on read, since a late refund may bring them back
    in range. Weather is also joined on read, so that a small batch does not have to scan the full weather history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shops: DataFrame,
        history: DataFrame,
        period: str = PERIOD,
    ):
        schema = "shop_id bigint, ds timestamp_ntz, cents bigint"
        self.table = MergeTable(
            spark, path, schema, _KEYS, {"cents": "sum(cents)"}, period
        )
        self._shops, self._history = shops, history

    def summarize(self, df: DataFrame) -> DataFrame:
        return _convert_to_cents(revenue_by_hour(df, SHOP_KEYS).drop("n_lines"))

    def read(self) -> DataFrame:
        hourly_df = filter_regular_hours(_convert_to_euros(self.table.read()))
        return join_hourly_weather(
            hourly_df, self._shops, build_hourly_weather_features(self._history)
        ).drop(*LOCATION)


def _convert_to_cents(df: DataFrame) -> DataFrame:
    return with_columns(df, cents=to_cents("y")).drop("y")


def _convert_to_euros(df: DataFrame) -> DataFrame:
    return with_columns(df, cents=to_euros("cents")).withColumnRenamed("cents", "y")
