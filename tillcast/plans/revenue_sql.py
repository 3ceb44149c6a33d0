"""DuckDB SQL equivalents of the ``revenue`` jobs. Expects views named after the input tables."""

CLEAN_TILL_LINES = """
SELECT DISTINCT order_id, shop_id, order_date, order_time, item_name, quantity, item_price
FROM till_lines
WHERE order_date IS NOT NULL AND order_time IS NOT NULL AND item_name IS NOT NULL
  AND quantity > 0 AND item_price > 0 AND item_price < 40000"""

DAILY_CENTS = """
SELECT shop_id, order_date AS ds, coalesce(sum(item_price), 0)::BIGINT AS cents, count(*) AS n_lines
FROM till_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

DAILY_REVENUE = f"SELECT shop_id, ds, cents / 100 AS y, n_lines FROM ({DAILY_CENTS})"

INLIER_DAYS = (
    f"SELECT shop_id, ds, y FROM ({DAILY_REVENUE}) WHERE y BETWEEN 60 AND 2300"
)

HOURLY_REVENUE = """
WITH lines AS (
    SELECT *, trim(split_part(order_time, ':', 1), ' ') AS hour_text,
           CASE WHEN regexp_full_match(hour_text, '[0-9]{1,2}') THEN hour_text::INT END AS clock_hour
    FROM till_lines)
SELECT shop_id, order_date + to_hours(clock_hour) AS ds, coalesce(sum(item_price), 0) / 100 AS y, count(*) AS n_lines
FROM lines WHERE order_date IS NOT NULL AND clock_hour <= 23 GROUP BY 1, 2"""

_CALENDAR_COLUMNS = """
year(ds)::INT AS cal_year, ['Winter', 'Spring', 'Summer', 'Fall'][quarter(ds)] AS season,
monthname(ds) AS month_name, weekofyear(ds)::INT AS iso_week, dayname(ds) AS weekday_name"""

REVENUE_CALENDAR = f"""
WITH daily AS ({DAILY_REVENUE}),
days AS (SELECT shop_id, DATE '2016-01-01' + unnest(range(2557))::INT AS ds FROM (SELECT DISTINCT shop_id FROM daily))
SELECT shop_id, ds, coalesce(y, 0) AS revenue, y IS NOT NULL AS traded, {_CALENDAR_COLUMNS}
FROM days LEFT JOIN daily USING (shop_id, ds)"""

_HIERARCHY_LEAVES = f"""
SELECT shop_id, {_CALENDAR_COLUMNS}, sum(cents) AS total
FROM ({DAILY_CENTS}) WHERE year(ds) BETWEEN 2016 AND 2022 GROUP BY ALL HAVING total <> 0"""

REVENUE_HIERARCHY = (
    f"SELECT * EXCLUDE (total), total / 100 AS revenue FROM ({_HIERARCHY_LEAVES})"
)

REVENUE_ROLLUP = f"""
SELECT shop_id, (5 - bit_count(grouping(cal_year, season, month_name, iso_week, weekday_name)))::INT AS depth,
       cal_year, season, month_name, iso_week, weekday_name, sum(total) / 100 AS revenue, count(*) AS n_days
FROM ({_HIERARCHY_LEAVES}) GROUP BY shop_id, ROLLUP (cal_year, season, month_name, iso_week, weekday_name)"""

REVENUE_SNAPSHOT_CHECK = f"""
WITH timely AS (
    SELECT shop_id, order_date AS ds, coalesce(sum(item_price), 0) AS cents, count(*) AS snapshot_lines
    FROM till_lines WHERE uploaded_at::DATE <= order_date + 1 GROUP BY 1, 2)
SELECT shop_id, ds, location_id, cents / 100 AS y, snapshot_lines IS NOT NULL AS matched, snapshot_lines
FROM ({DAILY_CENTS}) LEFT JOIN timely USING (shop_id, ds, cents) LEFT JOIN shops USING (shop_id)"""
