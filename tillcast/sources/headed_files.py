"""Read any number of delimited files, of any size, whose headers may list the columns in different orders.

Spark's CSV reader applies one column order to all files. Here, a first scan finds the positions of the requested
columns in each file's header, and that layout is joined to the data rows. Both scans are split across tasks as usual,
and no file is loaded whole.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillcast.functions.sql import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    literal,
    over,
    quoted,
)
from tillcast.operators.joins import broadcast_if_small
from tillcast.session import materialize

# If there are too many layouts to broadcast, each file's lines are joined to its layout in chunks of this many bytes.
_STRETCH_BYTES = 64 << 20
_PLACE = (
    "_metadata.file_path",
    f"_metadata.file_block_start div {_STRETCH_BYTES} AS _stretch",
)
_LINE = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"


@dataclass(frozen=True)
class HeaderMappedReader:
    """Reader for the files at or below ``paths`` whose names match ``glob``.

    ``columns`` maps header names to output columns. Header names are trimmed of spaces and are case-sensitive. A
    duplicate name resolves to its first occurrence, and a missing one yields null. ``labels`` defines extra columns,
    computed once per file from ``file_path``. A byte order mark is ignored. See ``header_positions_expr`` for
    ``rest_in_order``.
    """

    spark: SparkSession
    paths: Sequence[str]
    columns: Mapping[str, str]
    sep: str = ","
    glob: str = "*"
    labels: Mapping[str, str] = field(default_factory=dict)
    rest_in_order: bool = False

    def plain_headers(self) -> DataFrame:
        """Return ``file_path``, labels and trimmed ``column_names`` for files whose header has a requested column."""
        names_expr = f"split(_header, {literal(_escape_regex(self.sep))})"
        headers = self._layouts(self._text(), names_expr).where(
            f"size(lacks) < {len(self.columns)}"
        )
        return headers.selectExpr(
            "file_path",
            *self.labels,
            f"transform({names_expr}, name -> trim(name)) AS column_names",
        )

    def plain_lines(self) -> DataFrame:
        """Read the lines of unquoted files, skipping empty lines, the header and any repeats of it.

        Each row has ``file_path``, ``file_id``, the labels, the raw ``line``, a ``text`` struct of trimmed fields,
        ``is_ragged`` (the field count differs from the header's) and ``lacks`` (the requested columns missing from
        the header). Both LF and CRLF line endings are supported.
        """
        sep_pattern = literal(_escape_regex(self.sep))
        text_df = self._text()
        layouts = self._layouts(text_df, f"split(_header, {sep_pattern})")
        lines = _strip_line_endings(
            self._with_layouts(text_df.selectExpr(*_PLACE, "value"), layouts), layouts
        )
        split_df = with_columns_no_pushdown(
            lines.where("line != '' AND NOT line <=> _header"),
            _fields=f"split(line, {sep_pattern})",
        )
        is_ragged_expr = "NOT size(_fields) <=> _width AS is_ragged"
        file_columns = ("file_path", "file_id", *self.labels, "lacks")
        return split_df.selectExpr(
            *file_columns, "line", is_ragged_expr, self._picked("trim({})")
        )

    def records(self, multi_line: bool = False) -> DataFrame:
        """Parse files with quoted fields into ``file_path``, ``file_id``, the labels and a ``text`` struct of fields.

        Empty and missing fields are null. ``multi_line`` allows line breaks inside quoted fields below the header, but
        limits parallelism to one task per file.
        """
        layouts = self._layouts(
            self._text(), parse_quoted_header_expr("_header", self.sep)
        )
        max_width = layouts.selectExpr(
            f"greatest(max(_width), {len(self.columns)})"
        ).first()[0]
        raw_columns = [f"_{i}" for i in range(max_width)]
        reader = self._reader().options(sep=self.sep, header=True, multiLine=multi_line)
        csv_df = reader.csv(
            list(self.paths), ", ".join(f"{column} string" for column in raw_columns)
        )
        joined = self._with_layouts(
            csv_df.selectExpr(*_PLACE, f"array({', '.join(raw_columns)}) AS _fields"),
            layouts,
        )
        return joined.selectExpr(
            "file_path", "file_id", *self.labels, self._picked("{}")
        )

    def _layouts(self, text_df: DataFrame, names_expr: str) -> DataFrame:
        """Return one row per file describing its header layout.

        A task reads its lines in order, so the header is the first line of the split at offset 0. Only lines containing
        a requested column name keep their text. The rest are aggregated into one row per split before the shuffle.
        """
        sep_pattern = _escape_regex(self.sep)
        names_pattern = "|".join(map(_escape_regex, self.columns))
        contains_name = " OR ".join(
            f"contains(value, {literal(name)})" for name in self.columns
        )
        field_pattern = literal(
            rf'(\A|{sep_pattern})[ "]*({names_pattern})[ "]*({sep_pattern}|\r?\z)'
        )
        lines = text_df.selectExpr(
            "_metadata.file_path",
            "_metadata.file_size AS _size",
            "_metadata.file_block_start AS _start",
            f"if(_start = 0 AND ({contains_name}) AND rlike(value, {field_pattern}), {_LINE}, NULL) AS _text",
            "monotonically_increasing_id() AS _place",
            "value",
        )
        split_stats = aggregate(
            lines,
            ["file_path", "_size", "_start", "_text"],
            _first="min(_place)",
            _last="max(_place)",
            _bytes="sum(octet_length(value) + 1)",
            _with_cr=r"max_by(if(endswith(value, '\r'), xxhash64(value), NULL), _place)",
        )
        missing_final_lf = f"_size + 1 - sum(_bytes) IN (0, {len(BOM_UTF8)})"
        headers = aggregate(
            split_stats,
            ["file_path", "_size"],
            _header="min_by(_text, struct(_start, _first))",
            _cut_off=f"if({missing_final_lf}, max_by(_with_cr, struct(_start, _last)), NULL)",
        )
        parsed = with_columns(
            headers,
            _names=f"transform({names_expr}, name -> trim(name))",
            **self.labels,
        )
        positions = header_positions_expr(
            list(self.columns), "_names", self.rest_in_order
        )
        layouts = with_columns(
            parsed,
            file_id="monotonically_increasing_id()",
            _width="size(_names)",
            _places=positions,
        )
        missing_columns = (
            f"array_except({literal(self.columns)}, coalesce(_names, array()))"
        )
        return materialize(with_columns(layouts, lacks=missing_columns).drop("_names"))

    def _with_layouts(self, rows: DataFrame, layouts: DataFrame) -> DataFrame:
        chunk_layouts = with_columns(
            layouts, _stretch=f"explode(sequence(0, _size div {_STRETCH_BYTES}))"
        )
        return rows.join(broadcast_if_small(chunk_layouts), ["file_path", "_stretch"])

    def _picked(self, template: str) -> str:
        fields = (
            template.format(f"get(_fields, _places[{i}])")
            for i in range(len(self.columns))
        )
        return f"struct({', '.join(map('{} AS {}'.format, fields, map(quoted, self.columns.values())))}) AS text"

    def _text(self) -> DataFrame:
        return self._reader().text(list(self.paths), lineSep="\n")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=self.glob
        )


def header_positions_expr(
    wanted: Sequence[str], names: str, rest_in_order: bool = False
) -> str:
    """Build a SQL expression for the zero-based position of each ``wanted`` column in ``names``, or -1 if absent.

    With ``rest_in_order``, unmatched columns are assigned the remaining positions from left to right. For example,
    the headers ``Date,rate`` and ``rate,Date`` both map to the columns ``ds`` and ``rate``.
    """
    positions = f"transform({literal(wanted)}, name -> coalesce(int(array_position({names}, name)), 0) - 1)"
    if not rest_in_order:
        return positions
    fallback = f"array_except(sequence(0, {len(wanted) - 1}), named)[size(filter(slice(named, 1, at), own -> own < 0))]"
    return f"transform(array({positions}), named -> transform(named, (place, at) -> if(place < 0, {fallback}, place)))[0]"


def parse_quoted_header_expr(header: str, sep: str) -> str:
    """Build a SQL expression that splits a header line into column names, which may be quoted."""
    unquoted_sep = literal(f'{_escape_regex(sep)}(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)')
    return f"""transform(split({header}, {unquoted_sep}), name -> trim(BOTH '"' FROM trim(name)))"""


def _strip_line_endings(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a ``line`` column with the trailing CR removed.

    A CR at the very end of a file is not a line ending, so it is kept on one of the rows identical to the last line.
    """
    if layouts.where("_cut_off IS NOT NULL").isEmpty():
        return with_columns(rows, line=_LINE)
    matches_last = "_cut_off <=> xxhash64(value)"
    is_last = f"row_number() {over(['file_id'], '_stretch DESC')} = 1"
    candidates = with_columns(
        rows.where(matches_last), line=f"if({is_last}, value, {_LINE})"
    )
    return with_columns(rows.where(f"NOT {matches_last}"), line=_LINE).union(candidates)


def _escape_regex(text: str) -> str:
    """Escape ``text`` for a regex. A single character still qualifies for Spark's non-regex ``split`` fast path."""
    return "".join(
        character if character.isalnum() else "\\" + character for character in text
    )
