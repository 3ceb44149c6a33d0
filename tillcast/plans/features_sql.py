"""DuckDB SQL equivalents of the ``features`` jobs, run against views named after the input tables."""

from tillcast.plans.covariates_sql import (
    DAILY_FOOT_TRAFFIC,
    HOLIDAY_CALENDAR,
    IN_LOCKDOWN,
    STEP_COVARIATES_ASOF,
    UNEMPLOYMENT_DAILY,
)
from tillcast.plans.revenue_sql import DAILY_REVENUE, HOURLY_REVENUE
from tillcast.plans.weather_sql import DEDUPLICATED_READINGS, NOON_READINGS
from tillcast.settings import DAILY_FEATURES as FEATURE_NAMES
from tillcast.settings import DAILY_WEATHER, HOURLY_WEATHER


def _fill_zero_exprs(columns: tuple[str, ...]) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)


WIDE_FEATURES = f"""
SELECT shop_id, ds, y, temp, feels_like, pressure, humidity, wind_speed, wind_deg, wind_gust, rain, clouds,
       weather_main, coalesce(holiday, 0) AS holiday, inflation_rate, consumption_climate, {IN_LOCKDOWN} AS cov_lock,
       unemp_district, unemp_centre, pedestrians
FROM ({DAILY_REVENUE}) LEFT JOIN shops USING (shop_id)
LEFT JOIN ({NOON_READINGS}) USING (location_id, ds)
LEFT JOIN ({HOLIDAY_CALENDAR}) USING (ds)
LEFT JOIN inflation USING (ds)
LEFT JOIN (SELECT shop_id, ds, consumption_climate FROM ({STEP_COVARIATES_ASOF})) USING (shop_id, ds)
LEFT JOIN ({UNEMPLOYMENT_DAILY}) USING (district_id, ds)
LEFT JOIN ({DAILY_FOOT_TRAFFIC}) USING (location_id, ds)"""

DAILY_FEATURES = f"""
SELECT shop_id, ds, y, {_fill_zero_exprs(FEATURE_NAMES)} FROM ({WIDE_FEATURES}) WHERE y BETWEEN 60 AND 2300"""

HOURLY_FEATURES = f"""
SELECT shop_id, ds, y, temp, humidity, wind_speed, rain_1h, clouds_all
FROM ({HOURLY_REVENUE}) LEFT JOIN shops USING (shop_id)
LEFT JOIN (SELECT location_id, stamp AS ds, {_fill_zero_exprs(HOURLY_WEATHER)} FROM ({DEDUPLICATED_READINGS}))
USING (location_id, ds)"""

_MIN_MAX_SCALED_COLUMNS = ", ".join(
    f"({name} - min({name}) OVER shop) / coalesce(nullif(max({name}) OVER shop - min({name}) OVER shop, 0), 1) AS {name}"
    for name in (*DAILY_WEATHER, "unemp_district", "consumption_climate")
)

SCALED_FEATURES = f"""
WITH days AS (
    SELECT *, quantile_cont(inflation_rate, [0.25, 0.5, 0.75]) OVER (PARTITION BY shop_id) AS q FROM ({DAILY_FEATURES}))
SELECT shop_id, ds, y, holiday, cov_lock, {_MIN_MAX_SCALED_COLUMNS},
       (inflation_rate - q[2]) / if(q[3] - q[1] < 1e-12, 1, q[3] - q[1]) AS inflation_rate
FROM days WINDOW shop AS (PARTITION BY shop_id)"""

_BAND_FLAGS = ", ".join(
    f"coalesce(band = {band}, false)::INT AS band_{band}" for band in range(1, 9)
)

TEMPERATURE_BANDS = f"""
SELECT shop_id, ds, y, temp, band, '(' || lo || ',' || hi || ']' AS band_label, {_BAND_FLAGS}
FROM ({DAILY_FEATURES})
LEFT JOIN (VALUES (1, -10, 0), (2, 0, 10), (3, 10, 15), (4, 15, 20), (5, 20, 25), (6, 25, 30), (7, 30, 35), (8, 35, 40))
  bands(band, lo, hi) ON temp > lo AND temp <= hi"""
