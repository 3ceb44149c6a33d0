"""Parsers for the upload bucket, a table with one row per file: ``(file_id, shop_id, file_path, file_text)``.

Column layouts vary by file. Each header is resolved once, before the text is exploded into lines, so each row carries
a few column positions rather than the full file content. No shuffle is needed. Fields are assumed to be unquoted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.parsing import (
    DAY_FIRST_DATE,
    ISO_DATE,
    parse_cents,
    parse_date,
    parse_decimal,
    parse_integer,
)
from tillcast.functions.sql import with_columns, with_columns_no_pushdown, literal
from tillcast.operators.cleaning import union_tables
from tillcast.sources.folders import HadoopDirectory
from tillcast.sources.headed_files import HeaderMappedReader

IS_VALID_LINE = "status = 'ok'"
LINE_ERROR_STATUSES = ("field_count", "bad_date", "bad_price")

# Mappings from header names in order and holiday files to output columns.
ORDER_FIELDS = {
    "date": "order_date",
    "time": "order_time",
    "item_name": "item_name",
    "item_price": "item_price",
}
HOLIDAY_FIELDS = {"ds": "ds", "Holiday": "holiday"}

_ORDER_FILE_PATTERN = literal(r"orders[0-9]{4}\.csv\z")
_ORDER_GLOB = "*orders[0-9][0-9][0-9][0-9].csv"
_UPLOAD_PATH_PATTERN = literal(r"/(-?[0-9]+)/(-?[0-9]+)-([^/]+)\z")
_HOLIDAY_FILE_NAME = "holidays.csv"
_HOLIDAY_HEADER_LINE = 2
_LINE_END_PATTERN = literal(r"\r?\n")


@dataclass(frozen=True)
class IndicatorFileSpec:
    """Format of an indicator file, which has a date column followed by one column per series."""

    name: str
    separator: str = ","
    date_format: str = ISO_DATE
    divisor: int = 1


INDICATOR_FILE_SPECS = (
    IndicatorFileSpec("inflation_rate.csv"),
    IndicatorFileSpec("consumption_climate.csv"),
    IndicatorFileSpec(
        "unemployment.csv", separator=";", date_format=DAY_FIRST_DATE, divisor=100
    ),
)


def read_uploaded_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read files matching ``<root_dir>/<shop_id>/<file_id>-<name>`` as upload bucket rows, ignoring all others.

    Downstream filters on ``file_path`` are pushed down to the file listing, so each file type can be read on its own.
    """
    files = spark.read.text(root_dir, wholetext=True, recursiveFileLookup=True)
    shop_id, file_id, file_name = (
        f"regexp_extract(_metadata.file_path, {_UPLOAD_PATH_PATTERN}, {group})"
        for group in (1, 2, 3)
    )
    return files.selectExpr(
        f"try_cast({file_id} AS bigint) AS file_id",
        f"try_cast({shop_id} AS bigint) AS shop_id",
        f"{shop_id} || '/' || {file_name} AS file_path",
        "value AS file_text",
    ).where("file_id IS NOT NULL AND shop_id IS NOT NULL")


def order_lines(files: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of the yearly order files, keeping the raw ``line`` and adding a ``status``.

    The status is the first validation error (``field_count``, ``bad_date``, ``bad_price``) or ``ok``. Typed columns are
    null for invalid lines.
    """
    raw_lines = _extract_named_fields(
        files.where(f"rlike(file_path, {_ORDER_FILE_PATTERN})"), ";", 1, ORDER_FIELDS
    )
    return _validate_order_lines(raw_lines).select(
        "file_id", "line_no", "shop_id", "status", *ORDER_FIELDS.values(), "line"
    )


def read_order_folder(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively read the order files under ``<root_dir>/<shop_id>`` and parse them as in ``order_lines``.

    Files may be of any size, and each is parsed using its own header. Rows have a ``file_path`` instead of a line
    number, the names missing from the header (``lacks``), and a ``quantity`` if it can be parsed. Repeated headers,
    other files, and directories not named after a shop ID are skipped.
    """
    quantity_expr = (
        f"if({IS_VALID_LINE}, {parse_integer('text.quantity', 9)}, NULL) AS quantity"
    )
    lines = _validate_order_lines(
        _create_order_reader(spark, root_dir).plain_lines().where("shop_id IS NOT NULL")
    )
    file_columns = ("file_id", "file_path", "shop_id", "lacks")
    return lines.selectExpr(
        *file_columns, "status", *ORDER_FIELDS.values(), quantity_expr, "line"
    )


def read_order_headers(spark: SparkSession, root_dir: str) -> DataFrame:
    """Return ``(file_path, shop_id, column_names, year)`` for each ``read_order_folder`` file with a known column."""
    headers = (
        _create_order_reader(spark, root_dir)
        .plain_headers()
        .where("shop_id IS NOT NULL")
    )
    return with_columns(
        headers, year=f"int(left(right(file_path, {len('yyyy.csv')}), 4))"
    )


def parse_holiday_lines(files: DataFrame) -> DataFrame:
    """Parse the valid lines of the holiday files into ``(shop_id, ds, holiday)``. An empty flag defaults to 0."""
    holiday_files = files.where(f"endswith(file_path, '/{_HOLIDAY_FILE_NAME}')")
    return (
        _extract_named_fields(holiday_files, ",", _HOLIDAY_HEADER_LINE, HOLIDAY_FIELDS)
        .where("NOT is_ragged AND text.holiday IN ('0', '1', '')")
        .selectExpr(
            "shop_id",
            f"{parse_date('text.ds')} AS ds",
            "int(text.holiday = '1') AS holiday",
        )
        .where("ds IS NOT NULL")
    )


def indicator_readings(
    files: DataFrame, specs: tuple[IndicatorFileSpec, ...] = INDICATOR_FILE_SPECS
) -> DataFrame:
    """Unpivot the indicator files to one row per valid line and series. Unparseable numbers become null."""
    return union_tables(_parse_indicator_readings(files, spec) for spec in specs)


def profile_csv_files(files: DataFrame) -> DataFrame:
    """Return the separator, column names and line counts of each ``.csv`` file. Headerless files count as empty."""
    parsed = files.where("endswith(file_path, '.csv')").selectExpr(
        "file_id",
        "shop_id",
        "substring_index(file_path, '/', -1) AS file_name",
        f"split(file_text, {_LINE_END_PATTERN}) AS lines",
        f"if(file_name = '{_HOLIDAY_FILE_NAME}', {_HOLIDAY_HEADER_LINE}, 1) AS header_no",
        "get(lines, header_no - 1) AS header",
        "CASE WHEN contains(header, ';') THEN ';' WHEN header != '' THEN ',' END AS separator",
        f"coalesce({_split_and_trim_expr('header', 'separator')}, array()) AS column_names",
        "if(separator IS NULL, array(), array_remove(slice(lines, header_no + 1, size(lines)), '')) AS body",
    )
    n_fields = "octet_length(line) - octet_length(replace(line, separator)) + 1"
    return parsed.selectExpr(
        "file_id",
        "shop_id",
        "file_name",
        "separator",
        "column_names",
        "bigint(size(body)) AS n_rows",
        f"bigint(size(filter(body, line -> {n_fields} != size(column_names)))) AS n_ragged",
    )


def _create_order_reader(spark: SparkSession, root_dir: str) -> HeaderMappedReader:
    depth = len(
        [part for part in HadoopDirectory(spark, root_dir).uri.split("/") if part]
    )
    path_columns = {
        "shop_id": f"try_cast(get(array_remove(split(file_path, '/'), ''), {depth}) AS bigint)"
    }
    return HeaderMappedReader(
        spark,
        [root_dir],
        ORDER_FIELDS | {"quantity": "quantity"},
        ";",
        _ORDER_GLOB,
        path_columns,
    )


def _validate_order_lines(raw_lines: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        raw_lines,
        order_date=parse_date("text.order_date"),
        order_time="nullif(text.order_time, '')",
        item_name="nullif(text.item_name, '')",
        item_price=parse_cents("text.item_price"),
    )
    status_expr = """
        CASE WHEN is_ragged THEN 'field_count'
             WHEN order_date IS NULL THEN 'bad_date'
             WHEN item_price IS NULL THEN 'bad_price'
             ELSE 'ok' END"""
    value_exprs = {
        name: f"if({IS_VALID_LINE}, {name}, NULL)" for name in ORDER_FIELDS.values()
    }
    return with_columns(with_columns(parsed, status=status_expr), **value_exprs)


def _parse_indicator_readings(files: DataFrame, spec: IndicatorFileSpec) -> DataFrame:
    matching_files = files.where(f"endswith(file_path, {literal('/' + spec.name)})")
    with_header = with_columns_no_pushdown(
        matching_files,
        header=f"transform({_header(spec.separator, 1)}, name -> replace(lower(name), ' ', '_'))",
    )
    lines = with_columns_no_pushdown(
        _explode_data_lines(with_header, 1),
        fields=f"split(line, {literal(spec.separator)})",
    )
    return (
        with_columns_no_pushdown(
            lines, ds=parse_date("trim(fields[0])", spec.date_format)
        )
        .where("size(fields) = size(header) AND ds IS NOT NULL")
        .selectExpr("*", "posexplode(fields) AS (place, cell)")
        .where("place > 0")
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS column_no",
            "shop_id",
            "header[place] AS series",
            "ds",
            f"{parse_decimal('trim(cell)')} / {spec.divisor} AS reading",
        )
    )


def _split_and_trim_expr(line: str, separator: str) -> str:
    return f"transform(split({line}, {separator}), field -> trim(field))"


def _header(separator: str, line_no: int) -> str:
    return _split_and_trim_expr(
        f"get(split(file_text, {_LINE_END_PATTERN}, {line_no + 1}), {line_no - 1})",
        literal(separator),
    )


def _explode_data_lines(files: DataFrame, header_line: int) -> DataFrame:
    """Explode each file's text into the non-empty lines after the header, numbered from the start of the file."""
    lines = files.selectExpr(
        "* EXCEPT (file_text)",
        f"posexplode(split(file_text, {_LINE_END_PATTERN})) AS (line_no, line)",
    )
    return with_columns(lines, line_no="line_no + 1").where(
        f"line_no > {header_line} AND line != ''"
    )


def _extract_named_fields(
    files: DataFrame, separator: str, header_line: int, column_mapping: dict[str, str]
) -> DataFrame:
    """Extract trimmed fields into a ``text`` struct. Duplicate header names use the first match; missing ones are null."""
    position_exprs = {
        f"{column}_at": f"int(array_position(header, {literal(name)})) - 1"
        for name, column in column_mapping.items()
    }
    with_header = with_columns_no_pushdown(
        with_columns(files, header=_header(separator, header_line)),
        width="size(header)",
        **position_exprs,
    )
    lines = with_columns_no_pushdown(
        _explode_data_lines(with_header, header_line),
        fields=f"split(line, {literal(separator)})",
    )
    field_exprs = ", ".join(
        f"trim(get(fields, {column}_at)) AS {column}"
        for column in column_mapping.values()
    )
    return with_columns(
        lines, is_ragged="size(fields) != width", text=f"struct({field_exprs})"
    )
