"""CSV readers and writers for any file system. Large files are split across tasks, and schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv, split
from pyspark.sql.types import StructType

from tillcast.functions.parsing import ISO_DATE, parse_cents, parse_date
from tillcast.functions.sql import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    quoted,
)
from tillcast.sources.headed_files import (
    HeaderMappedReader,
    header_positions_expr,
    parse_quoted_header_expr,
)
from tillcast.sources.snapshots import find_latest_attempt, write_attempt

# By default, Spark trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> DataFrame:
    """Write ``df`` with a header as the latest CSV output under ``path`` and read it back.

    As with snapshots, each attempt writes to its own numbered directory, so jobs can be rerun or restarted safely.
    Use the returned DataFrame downstream to avoid recomputing ``df``.
    """
    writer = df.write.format("csv").options(
        sep=sep, header=True, **_LOSSLESS_WRITE_OPTIONS
    )
    return _read_csv_output(
        df.sparkSession, write_attempt(df.sparkSession, writer, path), df.schema, sep
    )


def read_latest_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame | None:
    """Read the latest complete ``write_csv`` output under ``path``, or return ``None`` if there is none."""
    attempt_dir = find_latest_attempt(spark, path)
    return _read_csv_output(spark, attempt_dir, schema, sep) if attempt_dir else None


def read_features(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    date_format: str = ISO_DATE,
) -> DataFrame:
    """Read the columns in ``schema`` using each file's own header. Unparseable fields become null.

    Header columns that do not match by name are mapped by position to the remaining schema columns.
    """
    column_types = _parse_column_types(schema)
    records = HeaderMappedReader(
        spark, [path], {name: name for name in column_types}, sep, rest_in_order=True
    ).records()
    return records.selectExpr(*_cast_exprs(column_types, date_format))


def read_sales(
    spark: SparkSession,
    paths: Sequence[str],
    sep: str = ";",
    keys: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read till exports as ``(file_path, order_date, order_time, item_price)``. Invalid dates and prices become null.

    Each path is a file, directory or glob. Each file is parsed using its own header, since the layout changes from year
    to year. ``keys`` maps additional columns to their types. ``multi_line`` allows line breaks inside quoted fields,
    but limits parallelism to one task per file.
    """
    column_mapping = {
        name: name for name in (*(keys or {}), "date", "time", "item_price")
    }
    records = HeaderMappedReader(spark, paths, column_mapping, sep).records(multi_line)
    return records.selectExpr(
        "file_path",
        *_cast_exprs(keys or {}),
        f"{parse_date('trim(text.date)')} AS order_date",
        "trim(text.time) AS order_time",
        f"{parse_cents('trim(text.item_price)')} AS item_price",
    )


def read_csv_with_preamble(
    spark: SparkSession, path: str, schema: str, sep: str = ",", skip: int = 1
) -> DataFrame:
    """Read CSV files with ``skip`` arbitrary preamble lines before the header, adding each row's ``file_path``.

    Columns are resolved as in ``read_features``. Spark does not guarantee line order, so each file is read whole by a
    single task to number its lines.
    """
    column_types = _parse_column_types(schema)
    files = spark.read.text(path, wholetext=True)
    file_lines = files.select(
        "_metadata.file_path", split("value", r"\r?\n").alias("lines")
    )
    with_header = with_columns(
        file_lines, names=parse_quoted_header_expr(f"get(lines, {skip})", sep)
    )
    max_columns = with_header.selectExpr(
        f"greatest(max(size(names)), {len(column_types)})"
    ).first()[0]
    with_positions = with_columns_no_pushdown(
        with_header,
        places=header_positions_expr(list(column_types), "names", rest_in_order=True),
    )
    lines = with_positions.selectExpr(
        "file_path", "places", "posexplode(lines) AS (line_no, line)"
    )
    options = {
        "sep": sep,
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    fields = from_csv(
        "line",
        ", ".join(f"_{position} string" for position in range(max_columns)),
        options,
    )
    field_exprs = ", ".join(
        f"get(fields, places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(column_types)
    )
    return (
        lines.where(f"line_no > {skip} AND line != ''")
        .withColumn("fields", fields)
        .selectExpr("file_path", "places", "array(fields.*) AS fields")
        .selectExpr("file_path", f"struct({field_exprs}) AS text")
        .selectExpr("file_path", *_cast_exprs(column_types))
    )


def read_prefix(
    spark: SparkSession,
    uri: str,
    schema: StructType | str,
    glob: str = "*.csv",
    sep: str = ",",
) -> DataFrame:
    """Recursively read the files under ``uri`` whose names match ``glob``, adding each row's ``file_path``.

    Columns in ``schema`` are resolved by name against each file's header. Missing and unparseable fields become null.
    """
    column_types = _parse_column_types(schema)
    records = HeaderMappedReader(
        spark, [uri], {name: name for name in column_types}, sep, glob
    ).records()
    return records.selectExpr("file_path", *_cast_exprs(column_types))


def _parse_column_types(schema: StructType | str) -> dict[str, str]:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in struct_type}


def _cast_exprs(
    column_types: Mapping[str, str], date_format: str | None = None
) -> list[str]:
    def build_cast_expr(column: str, data_type: str) -> str:
        use_date_format = date_format and data_type == "date"
        return (
            f"try_to_date(trim({column}), {literal(date_format)})"
            if use_date_format
            else f"try_cast({column} AS {data_type})"
        )

    return [
        f"{build_cast_expr(f'text.{quoted(name)}', data_type)} AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]


def _read_csv_output(
    spark: SparkSession, attempt_dir: str, schema: StructType, sep: str
) -> DataFrame:
    has_string_columns = any(field.dataType.typeName() == "string" for field in schema)
    # Unquoted empty fields are null for any nullValue; an unused sentinel preserves quoted empty strings.
    return spark.read.csv(
        attempt_dir,
        schema,
        sep=sep,
        header=True,
        multiLine=has_string_columns,
        nullValue="\0",
    )
