"""DuckDB SQL equivalents of the ``exploration`` jobs, run against views named after the input tables."""

from tillcast.plans.features_sql import DAILY_FEATURES, WIDE_FEATURES
from tillcast.plans.revenue_sql import DAILY_CENTS, DAILY_REVENUE
from tillcast.plans.weather_sql import DAILY_WEATHER, DAYTIME_RAIN_STATS


def _pearson_expr(a: str, b: str) -> str:
    def has_variance(column: str, other_column: str) -> str:
        return f"count(DISTINCT round({column}, 9)) FILTER ({other_column} IS NOT NULL) > 1"

    return f"CASE WHEN {has_variance(a, b)} AND {has_variance(b, a)} THEN if(abs(corr({a}, {b})) < 1e-9, 0, corr({a}, {b})) END"


def _place(tiebreaker: str) -> str:
    order_by = f"round(correlation, 9) DESC NULLS LAST, {tiebreaker}"
    return f"row_number() OVER (PARTITION BY shop_id ORDER BY {order_by})::INT AS place"


def _unpivot_sql(query: str, id_columns: str) -> str:
    return f"SELECT * FROM ({query}) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE ({id_columns}))))"


REVENUE_PROFILE = f"""
SELECT shop_id, stage, count(*) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS minimum,
       quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3, max(y) AS maximum
FROM (SELECT *, unnest(['raw', 'cleaned']) AS stage FROM ({DAILY_REVENUE}))
WHERE stage = 'raw' OR (y > 60 AND y < 2200) GROUP BY 1, 2"""

REVENUE_HISTOGRAM = f"""
WITH days AS (
    SELECT *, min(cents) OVER (PARTITION BY shop_id) AS lo, max(cents) OVER (PARTITION BY shop_id) AS hi
    FROM ({DAILY_CENTS}))
SELECT shop_id, bin, (lo + (bin - 1) * (hi - lo) / 15) / 100 AS bin_low, (lo + bin * (hi - lo) / 15) / 100 AS bin_high,
       count(*) FILTER (bin = if(hi = lo, 1, least(15, 1 + 15 * (cents - lo) // (hi - lo)))) AS n
FROM (SELECT *, unnest(range(1, 16))::INT AS bin FROM days) GROUP BY shop_id, bin, lo, hi"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS (
    SELECT *, min(x) OVER series AS lo, max(x) OVER series AS hi FROM ({_unpivot_sql(DAILY_FEATURES, "shop_id, ds")})
    WINDOW series AS (PARTITION BY shop_id, feature))
SELECT shop_id, feature, bin, lo, hi,
       count(*) FILTER (bin = if(hi = lo, 1, least(5, 1 + floor(5 * (x - lo) / (hi - lo) + 1e-9)))) AS n
FROM (SELECT *, unnest(range(1, 6))::INT AS bin FROM cells) GROUP BY shop_id, feature, bin, lo, hi"""

REVENUE_DENSITY = f"""
WITH days AS ({DAILY_REVENUE}),
ranges AS (
    SELECT shop_id, min(y) AS lo, max(y) AS hi, stddev_samp(y) * pow(count(*), -0.2) AS bandwidth
    FROM days GROUP BY 1 HAVING lo < hi),
grid AS (
    SELECT *, lo + (hi - lo) * (point_no - 1) / 199 AS x
    FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM ranges)),
curves AS (
    SELECT shop_id, point_no, x, bandwidth,
           avg(exp(-pow((x - y) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS height
    FROM grid JOIN days USING (shop_id) GROUP BY ALL)
SELECT shop_id, point_no, x, bandwidth, if(height < 1e-12, 0, height) AS density FROM curves"""

REVENUE_BOX_STATS = f"""
WITH days AS (SELECT * FROM ({DAILY_CENTS}) WHERE cents > 6000 AND cents < 220000),
boxes AS (
    SELECT shop_id, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence
    FROM days GROUP BY 1)
SELECT shop_id, count(*) AS n, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
       min(cents) FILTER (cents >= low_fence) / 100 AS whisker_low,
       max(cents) FILTER (cents <= high_fence) / 100 AS whisker_high,
       count(*) FILTER (cents < low_fence) AS n_low, count(*) FILTER (cents > high_fence) AS n_high
FROM days JOIN boxes USING (shop_id) GROUP BY shop_id, q"""

REVENUE_DENSITY_GRID = f"""
WITH points AS (
    SELECT ds - min(ds) OVER () AS days_in, max(ds) OVER () - min(ds) OVER () AS days_span,
           cents - min(cents) OVER () AS cents_in, max(cents) OVER () - min(cents) OVER () AS cents_span
    FROM ({DAILY_CENTS}) WHERE cents BETWEEN 6000 AND 230000)
SELECT least(50, 1 + 50 * days_in // greatest(days_span, 1))::INT AS date_bin,
       least(50, 1 + 50 * cents_in // greatest(cents_span, 1))::INT AS revenue_bin, count(*) AS n
FROM points GROUP BY 1, 2"""

FEATURE_CORRELATION_MATRIX = f"""
WITH cells AS ({_unpivot_sql(WIDE_FEATURES, "shop_id, ds, weather_main")})
SELECT shop_id, a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n,
       {_pearson_expr("a.x", "b.x")} AS correlation
FROM cells a JOIN cells b USING (shop_id, ds) GROUP BY 1, 2, 3"""

FEATURE_RANKING = f"""
SELECT shop_id, feature, {_pearson_expr("x", "y")} AS correlation, {_place("feature")}
FROM ({_unpivot_sql(DAILY_FEATURES, "shop_id, ds, y")}) GROUP BY 1, 2"""

_RAIN_AT_NOON = f"""
SELECT shop_id, y, rain_1h, sum_rain, mean_rain, median_rain
FROM ({DAILY_REVENUE}) d LEFT JOIN shops s USING (shop_id)
LEFT JOIN ({DAYTIME_RAIN_STATS}) r ON r.location_id = s.location_id AND r.ds = d.ds + INTERVAL 12 HOUR"""

RAIN_MEASURE_RANKING = f"""
SELECT shop_id, feature AS measure, count(x) AS n, {_pearson_expr("x", "y")} AS correlation, {_place("feature")}
FROM ({_unpivot_sql(_RAIN_AT_NOON, "shop_id, y")}) GROUP BY 1, 2"""

WEATHER_CODE_CORRELATION = f"""
WITH days AS (
    SELECT shop_id, y, weather_id FROM ({DAILY_REVENUE}) JOIN shops USING (shop_id)
    JOIN ({DAILY_WEATHER}) USING (location_id, ds)),
flags AS (
    SELECT shop_id, codes.weather_id, y, coalesce(days.weather_id = codes.weather_id, false)::INT AS flag
    FROM (SELECT DISTINCT shop_id, weather_id FROM days WHERE weather_id IS NOT NULL) codes JOIN days USING (shop_id))
SELECT shop_id, weather_id, count(*) AS n_days, sum(flag)::BIGINT AS n_with, {_pearson_expr("flag", "y")} AS correlation,
       {_place("weather_id")}
FROM flags GROUP BY 1, 2"""
