"""Resolve not-modified revisit records in a web archive to their original full responses.

A crawler that receives "304 Not Modified" stores a revisit record without a payload. The payload comes from the latest
earlier full response for the same URL, provided that the validators match, and the headers are updated following the
HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillcast.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    literal,
    over,
)
from tillcast.llm.rows import deduplicate_by_key, join_key_table
from tillcast.session import materialize

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RECORD_SCHEMA = f"""
    record_id string, warc_type string, target_uri string, warc_date timestamp, profile string, http_status int,
    request_headers {HEADERS_TYPE}, headers {HEADERS_TYPE}, payload_digest string, payload binary,
    concurrent_to array<string>"""

# Headers that a 304 response may update on the stored response. Payload and connection headers are excluded.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# A response with more revisits than this is salted across multiple tasks.
REVISITS_PER_TASK = 1_000

_IS_CONDITIONAL_REQUEST = """(
    lower(warc_type) = 'request'
    AND exists(request_headers, own -> lower(own.name) IN ('if-none-match', 'if-modified-since')))"""
_IS_FULL_RESPONSE = "(lower(warc_type) = 'response' AND http_status = 200)"
_IS_NOT_MODIFIED = """(
    lower(warc_type) IN ('revisit', 'response') AND http_status = 304
    OR lower(warc_type) = 'revisit' AND endswith(profile, 'server-not-modified'))"""
_RECORD_KEY = "unhex(md5(to_json(struct(record_id, target_uri, unix_micros(warc_date), http_status, headers))))"


def canonical_url(url: str) -> str:
    """Return a SQL expression that canonicalizes a URL, evaluating to null if it has no host.

    Strips the ``http`` or ``https`` scheme, credentials, ``www.``, default port, trailing slash, fragment and tracking
    parameters. Lowercases the host and sorts the remaining query parameters.
    """
    url_pattern = r"r'(?is)^\s*(?:https?://|([a-z][a-z0-9+.-]*://))?(?:[^/?#]*@)?([^/?#\s]*)([^?#]*)\??([^#]*)'"
    scheme, host, path, query = (
        f"trim(regexp_extract({url}, {url_pattern}, {group}))" for group in range(1, 5)
    )
    host = (
        rf"nullif(regexp_replace(lower({host}), r'^www\d*\.|\.?(:80|:443)?$', ''), '')"
    )
    query_params = f"filter(split({query}, '&'), pair -> pair NOT RLIKE '(?i)^($|utm_|gclid=|fbclid=)')"
    query = (
        f"coalesce('?' || nullif(array_join(array_sort({query_params}), '&'), ''), '')"
    )
    return f"concat(lower({scheme}), {host}, trim(TRAILING '/' FROM {path}), {query})"


def header_value(headers: str, name: str) -> str:
    """Return a SQL expression for the value of the last header with the given lowercase name, or null if absent."""
    return f"nullif(trim(try_element_at(filter({headers}, own -> lower(own.name) = '{name}'), -1).value), '')"


def resolve_revisits(
    records: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Resolve each not-modified record in ``records`` (see ``RECORD_SCHEMA``), returning one row per such record.

    The output columns are ``record_id``, the canonical ``url``, ``warc_date``, ``status``, the ``original_id`` and
    ``original_date`` of the latest strictly earlier 200 response and, if resolved, its merged ``headers`` and its
    ``payload``. The status is one of:

    - ``resolved``: the validators match. ETags take precedence, then modification dates, then payload digests.
    - ``truncated_original``: the validators match, but the response was truncated or has no payload.
    - ``validator_mismatch``: the validators or payload digests differ. There is no fallback to an older response.
    - ``no_validator``: the two records have no validator type in common.
    - ``no_original``: no earlier response exists.
    - ``invalid``: the record has no valid URL or no date. Such responses are never used as originals either.

    Validators missing from a revisit are taken from its ``request_headers``, or from a request record linked to it in
    either direction through ``concurrent_to``.

    Timestamp ties between responses are broken by the greatest ``record_id``. Records are deduplicated by id, URL,
    date, status and headers. Null headers are treated as empty. Payloads are never truncated, and empty input produces
    empty output.
    """
    relevant_df = records.where(
        f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED} OR {_IS_CONDITIONAL_REQUEST}"
    )
    timeline = materialize(
        relevant_df.selectExpr(
            f"{_RECORD_KEY} AS row_key",
            "record_id",
            f"{canonical_url('target_uri')} AS url",
            "warc_date",
            f"coalesce({_IS_FULL_RESPONSE}, false) AS is_full",
            "lower(warc_type) = 'request' AS is_request",
            f"if({_IS_FULL_RESPONSE}, NULL, concurrent_to) AS concurrent_to",
            f"{_extract_validators()} AS validators",
            f"if({_IS_FULL_RESPONSE}, NULL, {_filter_refreshed_headers(refreshed_headers)}) AS fresh",
        )
    )
    status_expr = """CASE
        WHEN url IS NULL OR warc_date IS NULL THEN 'invalid'
        WHEN original IS NULL THEN 'no_original'
        WHEN agrees THEN 'resolved'
        WHEN NOT agrees THEN 'validator_mismatch'
        ELSE 'no_validator' END"""
    paired_df = _attach_latest_original(_attach_request_validators(timeline))
    validated_df = with_columns(
        paired_df, agrees=_validators_match("validators", "original.validators")
    )
    # Unresolved records use their own key as the join key: it matches no response and, unlike null, causes no skew.
    validated_df = with_columns(
        validated_df, status=status_expr, wanted="if(agrees, original.row_key, row_key)"
    )
    contents = deduplicate_by_key(
        records.where(_IS_FULL_RESPONSE), _RECORD_KEY, timeline.where("is_full")
    ).selectExpr(
        f"{_RECORD_KEY} AS wanted",
        "filter(coalesce(headers, array()), old -> old.name IS NOT NULL) AS stored",
        "payload",
    )
    is_outdated = (
        "array_contains(transform(fresh, new -> lower(new.name)), lower(old.name))"
    )
    return _join_contents(validated_df, contents).selectExpr(
        "record_id",
        "url",
        "warc_date",
        "if(status = 'resolved' AND payload IS NULL, 'truncated_original', status) AS status",
        "original.record_id AS original_id",
        "original.warc_date AS original_date",
        f"concat(filter(stored, old -> NOT {is_outdated}), fresh) AS headers",
        "payload",
    )


def _attach_request_validators(timeline: DataFrame) -> DataFrame:
    """Fill in missing revisit validators from linked request records, then drop the requests from the timeline."""
    requests = timeline.where("is_request")
    responses = timeline.where("NOT is_request")
    if not requests.isEmpty():
        # The join key is the id of the referenced record plus a flag for whether that record is the request.
        def explode_link_keys(df: DataFrame, is_request: bool) -> DataFrame:
            references = f"transform(coalesce(concurrent_to, array()), id -> struct(id AS id, {not is_request} AS kind))"
            link_keys = f"inline(array_append({references}, struct(record_id AS id, {is_request} AS kind)))"
            return df.selectExpr("row_key", "validators", link_keys).where(
                "id IS NOT NULL"
            )

        revisits = explode_link_keys(responses.where("NOT is_full"), False).drop(
            "validators"
        )
        linked_df = revisits.join(
            explode_link_keys(requests, True).drop("row_key"), ["id", "kind"]
        )
        responses = with_columns(
            responses.join(
                aggregate(linked_df, ["row_key"], asked="max(validators)"),
                "row_key",
                "left",
            ),
            validators="""struct(
                coalesce(validators.tags, asked.tags) AS tags, validators.modified,
                coalesce(validators.unchanged_since, asked.unchanged_since) AS unchanged_since, validators.digest)""",
        )
    return responses.drop("is_request", "concurrent_to")


def _join_contents(revisits: DataFrame, contents: DataFrame) -> DataFrame:
    """Left join revisits to response contents on ``wanted``, salting hot keys.

    Spark's skew handling would only see the narrow revisit rows, not the payload joined to each. Instead, revisits are
    counted per key, and each hot response is replicated once per salt.
    """
    salt_counts = aggregate(
        revisits, ["wanted AS row_key"], n_salts=f"ceil(count(*) / {REVISITS_PER_TASK})"
    )
    hot_keys = materialize(salt_counts.where("n_salts > 1"))
    revisits, contents = (
        join_key_table(df, "wanted", hot_keys, "left") for df in (revisits, contents)
    )
    revisits = with_columns(
        revisits, salt="pmod(xxhash64(row_key), coalesce(n_salts, 1))"
    )
    contents = with_columns(
        contents, salt="explode(sequence(0, coalesce(n_salts, 1) - 1))"
    ).drop("n_salts")
    return revisits.join(contents.hint("merge"), ["wanted", "salt"], "left")


def _attach_latest_original(timeline: DataFrame) -> DataFrame:
    """As-of join each revisit to ``original``, the latest earlier full response for its URL, or null if none exists.

    Records are range-partitioned evenly, so a hot URL is spread across many tasks. Each partition is seeded with the
    last response from all preceding partitions, using a broadcast table with one row per partition.
    """
    sort_cols = ["url", "warc_date", "is_full", "record_id", "row_key"]
    response_expr = "struct(url, warc_date, record_id, row_key, validators)"
    partitioned_df = timeline.distinct().repartitionByRange(*sort_cols)
    partitioned_df = materialize(
        with_columns(partitioned_df, range_no="spark_partition_id()")
    )
    partitioned_df = with_columns(
        partitioned_df,
        response=f"if(is_full AND warc_date IS NOT NULL, {response_expr}, NULL)",
    )
    carryover_df = aggregate(
        partitioned_df, ["range_no"], last="max(response)"
    ).selectExpr(
        "range_no", f"max(last) {over([], 'range_no', PRECEDING_FRAME)} AS carried"
    )
    partition_window = over(
        ["range_no", "url"], ", ".join(sort_cols[1:]), CUMULATIVE_FRAME
    )
    latest_expr = f"coalesce(max(response) {partition_window}, carried)"
    joined_df = with_columns(
        partitioned_df.join(broadcast(carryover_df), "range_no"), latest=latest_expr
    )
    return with_columns(
        joined_df.where("NOT is_full"), original="if(latest.url = url, latest, NULL)"
    )


def _parse_http_date(value: str) -> str:
    date_string = (
        rf"regexp_extract({value}, r'\d\d \w\w\w \d{{4}} \d\d:\d\d:\d\d GMT', 0)"
    )
    return f"try_to_timestamp({date_string}, 'dd MMM yyyy HH:mm:ss z')"


def _extract_validators() -> str:
    """Return a SQL struct of a record's ETags (without the weak ``W/`` prefix), validator dates and payload digest."""
    if_none_match = header_value("request_headers", "if-none-match")
    etags = f"coalesce({header_value('headers', 'etag')}, if({_IS_FULL_RESPONSE}, NULL, {if_none_match}))"
    return rf"""struct(
        transform(regexp_extract_all({etags}, r'(?:W/)?("[^"]*"|[^,\s]+)'), tag -> btrim(tag, '"')) AS tags,
        {_parse_http_date(header_value("headers", "last-modified"))} AS modified,
        {_parse_http_date(header_value("request_headers", "if-modified-since"))} AS unchanged_since,
        lower(payload_digest) AS digest)"""


def _validators_match(new: str, old: str) -> str:
    """Return a SQL predicate for whether the validators identify the same content, or null if they are not comparable.

    If the revisit's only date is the request's ``If-Modified-Since``, the original must have been current on that
    date: modified no later and fetched no earlier.
    """
    return f"""if({new}.digest <> {old}.digest, false, coalesce(
        arrays_overlap({new}.tags, {old}.tags),
        {new}.modified = {old}.modified,
        {new}.unchanged_since BETWEEN {old}.modified AND original.warc_date,
        {new}.digest = {old}.digest))"""


def _filter_refreshed_headers(refreshed_headers: Sequence[str]) -> str:
    allowed_names = literal([name.lower() for name in refreshed_headers])
    return f"filter(coalesce(headers, array()), new -> array_contains({allowed_names}, lower(new.name)))"
