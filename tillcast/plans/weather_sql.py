"""DuckDB SQL that reproduces the results of the ``weather`` jobs, using views named after the input tables."""

from tillcast.plans.revenue_sql import HOURLY_REVENUE


def parse_timestamp_expr(column: str) -> str:
    """Build SQL to parse the first 19 characters of ``column`` as a timestamp, or null if they do not round-trip."""
    prefix = f"left({column}, 19)"
    timestamp_format = "'%Y-%m-%d %H:%M:%S'"
    parsed = f"try_strptime({prefix}, {timestamp_format})"
    return f"CASE WHEN {column} >= '0001' AND strftime({parsed}, {timestamp_format}) = {prefix} THEN {parsed} END"


def utc_time(column: str) -> str:
    """Build SQL to convert ``column``, a timestamp string with a UTC offset, to a UTC timestamp."""
    offset_minutes = f"if({column}[21] = '-', -1, 1) * ({column}[22:23]::INT * 60 + {column}[24:25]::INT)"
    is_valid_offset = rf"regexp_full_match({column}[20:], ' [+-]\d\d[0-5]\d') AND {column}[22:] <= '1800'"
    return f"CASE WHEN {is_valid_offset} THEN {parse_timestamp_expr(column)} - to_minutes({offset_minutes}) END"


DEDUPLICATED_READINGS = f"""
SELECT * REPLACE (humidity::DOUBLE AS humidity, wind_deg::DOUBLE AS wind_deg, clouds_all::DOUBLE AS clouds_all),
       count(*) OVER (PARTITION BY location_id, stamp) AS n_readings
FROM (SELECT *, {parse_timestamp_expr("dt_iso")} AS stamp FROM weather_history) WHERE stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, stamp ORDER BY reading_id) = 1"""

NOON_READINGS = f"""
SELECT *, stamp::DATE AS ds, rain_1h AS rain, clouds_all AS clouds
FROM ({DEDUPLICATED_READINGS}) WHERE stamp::TIME = TIME '12:00:00'"""

DAILY_WEATHER = f"""
SELECT location_id, ds, reading_id, temp, humidity, wind_speed, wind_deg, rain, clouds, weather_id, weather_main,
       n_readings AS n_noon
FROM ({NOON_READINGS})"""

DAYTIME_RAIN_STATS = f"""
SELECT location_id, stamp AS ds, rain_1h, coalesce(sum(rain_1h) OVER same_day, 0) AS sum_rain,
       avg(rain_1h) OVER same_day AS mean_rain, quantile_cont(rain_1h, 0.5) OVER same_day AS median_rain
FROM ({DEDUPLICATED_READINGS}) WHERE hour(stamp) BETWEEN 8 AND 22
WINDOW same_day AS (PARTITION BY location_id, stamp::DATE)"""

HOURLY_WEATHER_LOCAL_TIME = f"""
WITH timed AS (SELECT *, replace(dt_iso, ' UTC', '') AS written, {utc_time("written")} AS utc_time FROM weather_history)
SELECT location_id, utc_time + to_seconds(timezone) AS ds, utc_time, coalesce(temp, 0) AS temp,
       coalesce(humidity, 0)::DOUBLE AS humidity, coalesce(wind_speed, 0) AS wind_speed,
       coalesce(rain_1h, 0) AS rain_1h, coalesce(clouds_all, 0)::DOUBLE AS clouds_all
FROM timed WHERE utc_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, ds ORDER BY reading_id) = 1"""

_MEASUREMENT_COLUMNS = """
temp, visibility, dew_point, feels_like, temp_min, temp_max, pressure, sea_level, grnd_level, humidity,
wind_speed, wind_deg, wind_gust, rain_1h, rain_3h, snow_1h, snow_3h, clouds_all"""

WEATHER_DUPLICATE_FLAGS = f"""
SELECT reading_id, location_id, dt,
       row_number() OVER (PARTITION BY location_id, dt ORDER BY reading_id)::INT AS occurrence,
       occurrence > 1 AS is_repeat,
       row_number() OVER (PARTITION BY location_id, dt, dt_iso, timezone, city_name, lat, lon, {_MEASUREMENT_COLUMNS},
                          weather_id, weather_main, weather_description, weather_icon
                          ORDER BY reading_id) > 1 AS is_copy
FROM weather_history"""

WEATHER_VALUE_COUNTS = """
SELECT location_id, column_name, label, count(*) AS n,
       row_number() OVER (PARTITION BY location_id, column_name ORDER BY n DESC, label)::INT AS place
FROM weather_history UNPIVOT (label FOR column_name IN (weather_main, weather_description)) GROUP BY 1, 2, 3"""

WEATHER_PROFILE = f"""
SELECT location_id, column_name, count(*) AS n_rows, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM weather_history UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_MEASUREMENT_COLUMNS})) GROUP BY 1, 2"""

WEATHER_MATCH_AUDIT = f"""
WITH matched AS (
    SELECT h.shop_id, h.ds, h.y, count(w.reading_id) AS matches
    FROM ({HOURLY_REVENUE}) h LEFT JOIN shops s USING (shop_id)
    LEFT JOIN weather_history w
      ON w.location_id = s.location_id AND left(w.dt_iso, 19) = strftime(h.ds, '%Y-%m-%d %H:%M:%S')
    GROUP BY ALL)
SELECT shop_id, year(ds)::INT AS cal_year, count(*) AS n_hours, count(*) FILTER (matches = 0) AS n_unmatched,
       count(*) FILTER (matches > 1) AS n_multiple, sum(greatest(matches, 1))::BIGINT AS n_merged,
       sum(round(y * 100)::BIGINT * greatest(matches - 1, 0)) / 100 AS excess_revenue
FROM matched GROUP BY 1, 2"""

_PARSED_FORECASTS = f"""
SELECT *, {parse_timestamp_expr("forecast_dt_iso")} AS issued_at, {parse_timestamp_expr("slice_dt_iso")} AS valid_at
FROM (SELECT DISTINCT * FROM weather_forecasts) WHERE issued_at IS NOT NULL AND valid_at IS NOT NULL"""

_DAYTIME_FORECASTS = f"""
SELECT location_id, issued_at::DATE AS issue_date, valid_at::DATE AS ds, temperature, wind_speed, accumulated,
       round_even(humidity, 0) AS humidity, round_even(clouds, 0) AS clouds, round_even(wind_deg, 0) AS wind_deg,
       rain * probability AS rain
FROM ({_PARSED_FORECASTS}) WHERE issued_at::TIME = TIME '00:00:00' AND hour(valid_at) BETWEEN 8 AND 22"""

DAILY_VINTAGES = f"""
SELECT location_id, issue_date, ds, round_even(round(avg(temperature) * 100, 8), 0) / 100 AS temp,
       round_even(avg(humidity), 0) AS humidity, round_even(avg(clouds), 0) AS clouds,
       round_even(round(avg(wind_speed) * 100, 8), 0) / 100 AS wind_speed, round_even(avg(wind_deg), 0) AS wind_deg,
       round_even(round(coalesce(sum(rain), 0) * 100, 8), 0) / 100 AS rain, count(*) AS n_slices
FROM ({_DAYTIME_FORECASTS}) GROUP BY 1, 2, 3"""

HOURLY_VINTAGES = f"""
SELECT location_id, issued_at, valid_at AS ds, temperature AS temp, humidity, wind_speed,
       rain * probability AS rain_1h, clouds AS clouds_all
FROM ({_PARSED_FORECASTS}) WHERE forecast_dt_iso[20:] = ' +0000 UTC' AND slice_dt_iso[20:] = ' +0000 UTC'"""

POOLED_VINTAGES = f"""
SELECT location_id, ds, min(issue_date) AS first_issue, count(DISTINCT issue_date) AS n_issues,
       avg(temperature) AS temp, avg(humidity) AS humidity, avg(clouds) AS clouds, avg(wind_speed) AS wind_speed,
       avg(wind_deg) AS wind_deg, avg(accumulated) AS accumulated, coalesce(sum(rain), 0) AS rain
FROM ({_DAYTIME_FORECASTS}) GROUP BY 1, 2"""

WEATHER_FORECAST_SKILL = f"""
WITH gaps AS (
    SELECT location_id, (ds - issue_date + 1)::INT AS lead_day, v.temp - w.temp AS temp,
           v.humidity - w.humidity AS humidity, v.clouds - w.clouds AS clouds,
           v.wind_speed - w.wind_speed AS wind_speed, v.rain - coalesce(w.rain, 0) AS rain
    FROM ({DAILY_VINTAGES}) v JOIN ({DAILY_WEATHER}) w USING (location_id, ds))
SELECT location_id, lead_day, feature, count(*) AS n, avg(abs(gap)) AS mae, sqrt(avg(gap * gap)) AS rmse
FROM gaps UNPIVOT (gap FOR feature IN (temp, humidity, clouds, wind_speed, rain))
WHERE lead_day BETWEEN 1 AND 16 GROUP BY 1, 2, 3"""
