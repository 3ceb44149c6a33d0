"""Read WARC files (ISO 28500) into the record schema used by ``revisits``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.sql import with_columns_no_pushdown
from tillcast.llm.kernels.warc_frames import BLANK_LINE, VERSION_PREFIX, frame_records
from tillcast.llm.revisits import header_value
from tillcast.llm.texts import CHUNK_BYTES, iter_chunk_slices
from tillcast.operators.cleaning import union_tables


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``parse_records`` for the plain or gzipped files at or below ``path``, with records framed by ``Content-Length``.

    A payload stays whole even if it holds WARC records itself. Where a record starts is known only from those before
    it, so each file streams through one task, a record at a time. A record must fit into a task, and into 2 GB. Gzipped
    files need no shuffle; plain ones, which Spark splits, are put back in order first.
    """
    fragments_df = spark.read.text(
        path, lineSep=(BLANK_LINE + VERSION_PREFIX).decode(), recursiveFileLookup=True
    )
    position_cols = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
    )
    gzipped_df, uncompressed_df = (
        fragments_df.where(
            f"{negation} endswith(_metadata.file_name, '.gz')"
        ).selectExpr(*position_cols, "binary(value) AS piece")
        for negation in ("", "NOT")
    )
    sorted_df = uncompressed_df.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "place"
    )
    record_dfs = (
        df.select("file_path", "piece").mapInArrow(_split_into_records, "record binary")
        for df in (gzipped_df, sorted_df)
    )
    return parse_records(union_tables(record_dfs))


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, which holds one complete WARC record per row, into ``RECORD_SCHEMA``.

    Missing or malformed fields are null. The payload is null if the record is shorter than its declared length or is
    marked as truncated. Payloads keep their transfer encoding. ``request_headers`` is set only for request records.
    """
    records_df = with_columns_no_pushdown(
        raw_df.select("record"),
        fields=_parse_headers("record"),
        rest=_message_body("record"),
    )
    content_length = f"try_cast({header_value('fields', 'content-length')} AS int)"
    is_complete = (
        f"length(rest) >= {content_length} AND {_warc_field('truncated')} IS NULL"
    )
    return with_columns_no_pushdown(
        records_df, block=f"substr(rest, 1, {content_length})", is_whole=is_complete
    ).selectExpr(
        f"{_warc_field('record-id')} AS record_id",
        f"{_warc_field('type')} AS warc_type",
        f"btrim({_warc_field('target-uri')}, '<>') AS target_uri",
        f"try_cast({_warc_field('date')} AS timestamp) AS warc_date",
        f"{_warc_field('profile')} AS profile",
        rf"try_cast(regexp_extract({_message_head('block')}, r'^HTTP/\S+ (\d\d\d)') AS int) AS http_status",
        f"if(lower({_warc_field('type')}) = 'request', {_parse_headers('block')}, NULL) AS request_headers",
        f"{_parse_headers('block')} AS headers",
        f"{_warc_field('payload-digest')} AS payload_digest",
        f"if(is_whole, {_message_body('block')}, NULL) AS payload",
        "filter(fields, own -> lower(own.name) = 'warc-concurrent-to').value AS concurrent_to",
    )


def _split_into_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["piece"])
        for row in batch[chunk_slice].to_pylist()
    )
    file_streams = (
        _restore_separators(map(itemgetter("piece"), file_rows))
        for _, file_rows in groupby(rows, itemgetter("file_path"))
    )
    buffer, buffered_bytes = [], 0
    for record in chain.from_iterable(map(frame_records, file_streams)):
        buffer.append(record)
        if (buffered_bytes := buffered_bytes + len(record)) >= CHUNK_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _restore_separators(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Restore the ``lineSep`` delimiters that the text reader stripped when splitting a file."""
    for index, (fragment, next_fragment) in enumerate(
        pairwise(chain(fragments, [None]))
    ):
        yield b"".join(
            [
                VERSION_PREFIX * (index > 0),
                fragment,
                BLANK_LINE * (next_fragment is not None),
            ]
        )


def _warc_field(name: str) -> str:
    return header_value("fields", f"warc-{name}")


def _parse_headers(message: str) -> str:
    """Return SQL that parses the headers between a message's start line and first blank line, unfolding them."""
    lines_expr = rf"split(regexp_replace(make_valid_utf8({_message_head(message)}), '\r\n[ \t]+', ' '), '\r\n')"
    header_expr = "struct(substring_index(line, ':', 1) AS name, trim(substr(line, instr(line, ':') + 1)) AS value)"
    return f"transform(filter({lines_expr}, (line, place) -> place > 0 AND contains(line, ':')), line -> {header_expr})"


def _message_head(message: str) -> str:
    """Return SQL for the content before the first blank line. The search is bytewise, so payloads are never decoded."""
    return rf"substring_index(string({message}), '\r\n\r\n', 1)"


def _message_body(message: str) -> str:
    return f"substr({message}, octet_length({_message_head(message)}) + 5)"
