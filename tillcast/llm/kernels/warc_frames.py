"""Split the bytes of a WARC file into records using their Content-Length headers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/1."

_HEADER_PATTERN = re.compile(rb"[\r\n]*+(WARC/1\.(?:[^\r\n]++\r\n)++)\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)


def frame_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the records of one file from its byte chunks. Chunks must not end inside a record header.

    Bytes within a record's declared length are never parsed as another record, even if they look like one. A record
    that is truncated, or not followed by a blank line, is yielded at least one byte short so that it can be detected
    as incomplete. If no header with a Content-Length is found where expected, the rest of that chunk is skipped.
    """
    buffer = bytearray()
    for chunk in pieces:
        buffer += chunk
        while buffer:
            header_match = _HEADER_PATTERN.match(buffer)
            length_match = header_match and _CONTENT_LENGTH_PATTERN.search(
                header_match[1]
            )
            if not length_match:
                buffer = bytearray()
            elif len(buffer) < (end := header_match.end() + int(length_match[1])) + len(
                BLANK_LINE
            ):
                break
            else:
                is_terminated = buffer.startswith(BLANK_LINE, end)
                yield bytes(
                    buffer[header_match.start(1) : end if is_terminated else end - 1]
                )
                buffer = buffer[end:]
    if buffer:
        yield bytes(buffer.lstrip(b"\r\n"))
