"""DuckDB SQL that reproduces the results of the ``storage`` jobs, using views named after the input tables."""

_YEARLY_REVENUE_COLUMNS = ", ".join(
    f"coalesce(sum(item_price) FILTER (year(order_date) = {year}), 0)::BIGINT AS _{year}"
    for year in range(2016, 2023)
)

WAREHOUSE_LOAD = f"""
SELECT if(uploaded_at < TIMESTAMP '2022-01-01', 'history', 'recent') AS batch, shop_id, {_YEARLY_REVENUE_COLUMNS}
FROM till_lines WHERE year(order_date) BETWEEN 2016 AND 2022 GROUP BY 1, 2"""

CACHED_MONTHLY_REVENUE = """
SELECT shop_id, date_trunc('month', order_date)::DATE AS month_start, coalesce(sum(item_price), 0) / 100 AS revenue,
       count(*) AS n_lines, count(DISTINCT order_date) AS n_days, true AS from_cache
FROM till_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

MERGE_LATE_REVENUE = """
SELECT shop_id, order_date AS ds, coalesce(sum(item_price), 0) / 100 AS y, count(*) AS n_lines,
       count(DISTINCT year(uploaded_at)) AS n_batches, max(uploaded_at) AS last_upload
FROM till_lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""
