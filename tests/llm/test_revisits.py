"""Test WARC revisit resolution on small synthetic web archives."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest

from tests.helpers import make_df, rows
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.jobs import archive_revisits
from tillcast.llm.revisits import RECORD_SCHEMA, canonical_url, resolve_revisits
from tillcast.llm.warc_files import read_warc

pytestmark = pytest.mark.usefixtures("spark")

MAY, JUNE, NEXT_YEAR = (
    f"Mon, {day} 00:00:00 GMT" for day in ("01 May 2023", "05 Jun 2023", "03 Jun 2024")
)


def record(
    name: str | None,
    url: str | None,
    hour: int | None,
    status: int,
    headers=None,
    asked=None,
    **overrides,
) -> dict:
    return {
        "record_id": name,
        "warc_type": "revisit" if status == 304 else "response",
        "target_uri": url,
        "warc_date": (
            None
            if hour is None
            else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
        ),
        "http_status": status,
        "headers": headers and list(headers.items()),
        "request_headers": asked and list(asked.items()),
        "payload": None if status == 304 else f"body of {name}".encode(),
        **overrides,
    }


def test_urls_are_canonicalized():
    canonical_by_url = {
        " HTTPS://user:pw@WWW.Example.COM:443/A/?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        "http://example.com": "example.com",
        "http://example.com./?#": "example.com",
        "http://m.example.com:8080/a@b?to=x@y": "m.example.com:8080/a@b?to=x@y",
        "FTP://example.com/a": "ftp://example.com/a",
        "http:///a": None,
        "": None,
        None: None,
    }
    urls = make_df("url string", [(url,) for url in canonical_by_url])
    assert (
        dict(urls.selectExpr("url", canonical_url("url")).collect()) == canonical_by_url
    )


def test_revisit_resolves_to_latest_prior_response_only_if_validators_match():
    etag_header = {"ETag": '"v1"'}
    revisits = {
        ("weak tag", "resolved", "a1"): record(
            None, "https://www.a.test/#x", 2, 304, {"etag": 'W/"v1"'}
        ),
        ("tag list", "resolved", "a1"): record(
            None, "a.test", 2, 304, asked={"If-None-Match": '"v,0", "v1"'}
        ),
        ("same date", "resolved", "a1"): record(
            None, "a.test", 2, 304, {"Last-Modified": MAY}
        ),
        ("asked since", "resolved", "a1"): record(
            None, "a.test", 2, 304, asked={"If-Modified-Since": JUNE}
        ),
        ("digest", "resolved", "a1"): record(
            None, "a.test", 2, 304, payload_digest="SHA1:A"
        ),
        ("same instant", "resolved", "a1"): record(None, "a.test", 5, 304, etag_header),
        ("other date", "validator_mismatch", "a1"): record(
            None, "a.test", 2, 304, {"Last-Modified": JUNE}
        ),
        ("gap", "validator_mismatch", "a1"): record(
            None, "a.test", 2, 304, asked={"If-Modified-Since": NEXT_YEAR}
        ),
        ("other digest", "validator_mismatch", "a1"): record(
            None, "a.test", 2, 304, etag_header, payload_digest="sha1:b"
        ),
        ("superseded", "validator_mismatch", "a3"): record(
            None, "a.test", 6, 304, etag_header
        ),
        ("bare", "no_validator", "a1"): record(
            None, "a.test", 2, 304, {"Last-Modified": "yesterday"}
        ),
        ("too early", "no_original", None): record(None, "a.test", 0, 304, etag_header),
        ("elsewhere", "no_original", None): record(None, "b.test", 9, 304, etag_header),
        ("no address", "invalid", None): record(None, None, 9, 304, etag_header),
        ("no date", "invalid", None): record(None, "a.test", None, 304, etag_header),
    }
    responses = [
        record(
            "a1",
            "http://a.test",
            1,
            200,
            etag_header | {"Last-Modified": MAY},
            payload_digest="sha1:a",
        ),
        record("error", "a.test", 3, 500, etag_header),
        record("a2", "a.test", 5, 200, etag_header),
        record("a3", "a.test", 5, 200, {"ETag": '"v2"'}),
        record("undated", "a.test", None, 200, etag_header),
        record("nowhere", None, 1, 200, etag_header),
    ]
    records = [
        *responses,
        *(revisit | {"record_id": name} for (name, _, _), revisit in revisits.items()),
        {},
    ] * 2
    resolved = resolve_revisits(
        with_conflicting_columns(
            make_df(RECORD_SCHEMA, records), "url", "status", "original", "row_key"
        )
    )
    assert rows(resolved, "record_id", "status", "original_id", "payload") == [
        (*expected, b"body of a1" if expected[1] == "resolved" else None)
        for expected in sorted(revisits)
    ]


def test_only_permitted_headers_are_refreshed():
    stored = {
        "Content-Length": "9",
        "Vary": "Accept",
        "VARY": "Cookie",
        "ETag": '"1"',
        "Expires": MAY,
        None: "x",
    }
    fresh = {
        "Content-Length": "0",
        "vary": "Origin",
        "Etag": '"1"',
        "Connection": "close",
        "Date": JUNE,
        None: "y",
    }
    profile_fields = {
        "http_status": None,
        "profile": "http://netpreserve.org/warc/1.1/revisit/server-not-modified",
    }
    records = [
        record(None, "a.test", 1, 200, stored),
        record(None, "a.test", 2, 304, fresh, **profile_fields),
    ]
    merged = [
        ("Content-Length", "9"),
        ("Expires", MAY),
        ("vary", "Origin"),
        ("Etag", '"1"'),
        ("Date", JUNE),
    ]
    assert rows(resolve_revisits(make_df(RECORD_SCHEMA, records)), "headers") == [
        (merged,)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_skewed_url_across_range_partitions_matches_brute_force(monkeypatch):
    monkeypatch.setattr("tillcast.llm.revisits.REVISITS_PER_TASK", 20)
    rng, records = random.Random(0), []
    for i in range(1500):
        url = "hot.test" if i % 3 else f"{rng.choice('az')}{rng.randrange(40)}.test"
        status = 200 if rng.random() < (0.004 if i % 3 else 0.3) else 304
        records.append(
            record(f"{i:04}", url, rng.randrange(300), status, {"ETag": "same"})
        )
    responses = [row for row in records if row["payload"]]
    expected = []
    for revisit in (row for row in records if not row["payload"]):
        prior_responses = [
            (response["warc_date"], response["record_id"], response["payload"])
            for response in responses
            if response["target_uri"] == revisit["target_uri"]
            and response["warc_date"] < revisit["warc_date"]
        ]
        expected.append(
            (revisit["record_id"], *max(prior_responses, default=[None] * 3)[1:])
        )
    assert (
        rows(
            resolve_revisits(make_df(RECORD_SCHEMA, records)),
            "record_id",
            "original_id",
            "payload",
        )
        == expected
    )


def written(
    warc_type: str, day: int, message: bytes, host: str = "a.test", *extra_fields: str
) -> bytes:
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <urn:{day}>",
        f"WARC-Target-URI: <http://{host}/>",
        *extra_fields,
    ]
    header_lines = [
        "WARC/1.0",
        *fields,
        f"WARC-Date: 2024-01-{day:02}T10:00:00Z",
        f"Content-Length: {len(message)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(header_lines).encode(), message, b""])


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_large_payload_is_read_intact_without_parsing_embedded_records(
    spark, tmp_path, name, pack
):
    ok, not_modified = (
        f'HTTP/1.1 {status}\r\nETag: "1"\r\n\r\n'.encode()
        for status in ("200 OK", "304 Not Modified")
    )
    nested_payload = (
        b"<html>\r\n\r\n" + written("response", 2, ok + b"forged", "b.test") * 500
    )
    records = [
        written("response", 1, ok + b"genuine", "b.test"),
        written("response", 3, ok + nested_payload, "c.test"),
    ]
    records += [
        written("revisit", 4, not_modified, "b.test"),
        written("revisit", 5, not_modified, "c.test"),
    ]
    records += [
        written("response", 6, ok + b"half", "d.test", "WARC-Truncated: length")
    ]
    records += [
        b"WARC/1.0\r\nno length\r\n\r\n",
        written("revisit", 7, not_modified, "d.test"),
    ]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    assert rows(
        resolve_revisits(read_warc(spark, str(tmp_path))),
        "original_id",
        "status",
        "payload",
    ) == [
        ("<urn:1>", "resolved", b"genuine"),
        ("<urn:3>", "resolved", nested_payload),
        ("<urn:6>", "truncated_original", None),
    ]


def test_revisit_without_validators_falls_back_to_request_record(spark, tmp_path):
    not_modified = b"HTTP/1.1 304 Not Modified\r\n\r\n"
    current_request, stale_request = (
        f'GET / HTTP/1.1\r\nIf-None-Match: "{etag}"\r\n\r\n'.encode() for etag in (1, 0)
    )
    records = [
        written("response", 1, b'HTTP/1.1 200 OK\r\nETag: "1"\r\n\r\nbody'),
        written("revisit", 2, not_modified),
        written(
            "request", 12, current_request, "a.test", "WARC-Concurrent-To: <urn:2>"
        ),
        written("request", 13, current_request),
        written(
            "revisit",
            3,
            not_modified,
            "a.test",
            "WARC-Concurrent-To: <urn:99>",
            "WARC-Concurrent-To: <urn:13>",
        ),
        written("revisit", 4, not_modified),
        written("request", 14, stale_request, "a.test", "WARC-Concurrent-To: <urn:4>"),
        written("revisit", 5, not_modified, "a.test", "WARC-Concurrent-To: <urn:2>"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    statuses = [
        status
        for _, status in rows(
            archive_revisits(spark, str(tmp_path)), "record_id", "status"
        )
    ]
    assert statuses == ["resolved", "resolved", "validator_mismatch", "no_validator"]


def test_revisit_resolves_binary_payload_across_files(spark, tmp_path):
    payload = bytes(range(256)) + b"\r\n\r\n"
    response = b'HTTP/1.1 200 OK\r\nETag: "1"\r\nLink: <a>,\r\n\t<b>\r\n\r\n' + payload
    not_modified = b'HTTP/1.1 304 Not Modified\r\nETag: W/"1"\r\n\r\n'
    gzip_members = [
        written("warcinfo", 1, b"software: none"),
        written("response", 2, response),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))
    revisits = written("revisit", 3, not_modified) + written("revisit", 5, not_modified)
    (tmp_path / "b.warc").write_bytes(revisits + written("response", 4, response)[:-20])
    (tmp_path / "c.warc").write_bytes(b"\xff no archive at all")
    headers = [("Link", "<a>, <b>"), ("ETag", 'W/"1"')]
    assert rows(
        resolve_revisits(read_warc(spark, str(tmp_path))),
        "original_id",
        "headers",
        "payload",
    ) == [
        ("<urn:2>", headers, payload),
        ("<urn:4>", headers, None),
    ]


def test_empty_archive():
    assert rows(resolve_revisits(make_df(RECORD_SCHEMA, []))) == []
