"""DuckDB SQL equivalents of the ``ingest`` jobs. Expects views named after the input tables."""

_LINES = r"string_split_regex(file_text, '\r?\n')"


def _split_lines_sql(path_predicate: str, separator: str, header_line: int) -> str:
    return f"""
    WITH files AS (SELECT *, {_LINES} AS lines, {separator} AS sep FROM bucket_files WHERE {path_predicate}),
    numbered AS (
        SELECT file_id, shop_id, sep, lines[{header_line}] AS head, unnest(lines) AS line,
               generate_subscripts(lines, 1)::INT AS line_no
        FROM files)
    SELECT file_id, line_no, shop_id, sep, [trim(f, ' ') FOR f IN string_split(head, sep)] AS names,
           [trim(f, ' ') FOR f IN string_split(line, sep)] AS fields
    FROM numbered WHERE line_no > {header_line} AND line <> ''"""


def _parse_iso_date_expr(column: str) -> str:
    is_iso_format = (
        rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') AND {column} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({column} AS DATE) END"


_RAW_ORDER_LINES = _split_lines_sql(
    r"regexp_matches(file_path, 'orders\d{4}\.csv$')", "';'", 1
)
_HOLIDAY_LINES = _split_lines_sql("ends_with(file_path, '/holidays.csv')", "','", 2)
_INDICATOR_LINES = _split_lines_sql(
    r"regexp_matches(file_path, '/(inflation_rate|consumption_climate|unemployment)\.csv$')",
    "if(ends_with(file_path, '/unemployment.csv'), ';', ',')",
    1,
)

ORDER_LINES = rf"""
WITH judged AS (
    SELECT *, fields[list_position(names, 'date')] AS day_text, {_parse_iso_date_expr("day_text")} AS day,
           fields[list_position(names, 'item_price')] AS price,
           CASE WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN day IS NULL THEN 'bad_date'
                WHEN regexp_full_match(price, '-?\d{{1,12}}') THEN 'ok'
                ELSE 'bad_price' END AS status
    FROM ({_RAW_ORDER_LINES}))
SELECT file_id, line_no, shop_id, status,
       if(status = 'ok', day, NULL) AS order_date,
       if(status = 'ok', nullif(fields[list_position(names, 'time')], ''), NULL) AS order_time,
       if(status = 'ok', nullif(fields[list_position(names, 'item_name')], ''), NULL) AS item_name,
       if(status = 'ok', try_cast(price AS BIGINT), NULL) AS item_price,
       fields[list_position(names, 'quantity')] AS quantity
FROM judged"""

INGEST_ORDER_FILES = f"SELECT * EXCLUDE (quantity) FROM ({ORDER_LINES})"

ORDER_FILES_DAILY_REVENUE = f"""
SELECT shop_id, order_date AS ds, sum(item_price) / 100 AS y, count(*) AS n_lines, count(DISTINCT file_id) AS n_files
FROM ({INGEST_ORDER_FILES}) WHERE status = 'ok' GROUP BY 1, 2"""

INGEST_HOLIDAY_FILES = f"""
WITH typed AS (
    SELECT shop_id, fields[list_position(names, 'ds')] AS day_text, {_parse_iso_date_expr("day_text")} AS ds,
           fields[list_position(names, 'Holiday')] AS flag
    FROM ({_HOLIDAY_LINES}) WHERE len(fields) = len(names))
SELECT shop_id, ds, max((flag = '1')::INT) AS holiday, count(*) AS n_lines
FROM typed WHERE ds IS NOT NULL AND flag IN ('0', '1', '') GROUP BY 1, 2"""

INGEST_COVARIATE_FILES = rf"""
WITH dated AS (
    SELECT *, CASE WHEN sep = ',' THEN fields[1]
                   WHEN regexp_full_match(fields[1], '\d\d/\d\d/\d{{4}}')
                   THEN array_to_string(list_reverse(string_split(fields[1], '/')), '-') END AS day_text,
           {_parse_iso_date_expr("day_text")} AS ds
    FROM ({_INDICATOR_LINES}) WHERE len(fields) = len(names)),
cells AS (
    SELECT *, unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS column_no FROM dated WHERE ds IS NOT NULL)
SELECT file_id, line_no, column_no, shop_id, replace(lower(names[column_no]), ' ', '_') AS series, ds,
       CASE WHEN regexp_full_match(cell, '-?\d+([.,]\d+)?')
            THEN replace(cell, ',', '.')::DOUBLE / if(sep = ';', 100, 1) END AS reading
FROM cells WHERE column_no > 1"""

BUCKET_INVENTORY = f"""
WITH files AS (
    SELECT file_id, shop_id, string_split(file_path, '/')[-1] AS file_name, {_LINES} AS lines,
           if(file_name = 'holidays.csv', 2, 1) AS header_no, nullif(lines[header_no], '') AS head,
           CASE WHEN contains(head, ';') THEN ';' WHEN head IS NOT NULL THEN ',' END AS separator
    FROM bucket_files WHERE ends_with(file_path, '.csv')),
counts AS (
    SELECT file_id, count(*) AS n_rows,
           count(*) FILTER (len(string_split(line, separator)) <> len(string_split(head, separator))) AS n_ragged
    FROM (SELECT file_id, head, separator, unnest(lines[header_no + 1:]) AS line FROM files WHERE head IS NOT NULL)
    WHERE line <> '' GROUP BY 1)
SELECT file_id, shop_id, file_name, separator,
       coalesce([trim(f, ' ') FOR f IN string_split(head, separator)], []) AS column_names,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_ragged, 0) AS n_ragged
FROM files LEFT JOIN counts USING (file_id)"""
