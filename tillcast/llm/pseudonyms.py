"""Replace PII in texts with format-preserving pseudonyms.

A pseudonym is a keyed Feistel permutation of the value within its format. Equal values therefore get the same pseudonym
across documents and runs, distinct values never collide, and no lookup table is stored or shuffled. Anyone with the
key can reverse the replacement, so the key must be protected like the data itself.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame

from tillcast.functions.sql import with_columns
from tillcast.llm.kernels.identifiers import FORMATS, Cipher, IdentifierFormat
from tillcast.llm.rows import temp_column_name
from tillcast.llm.texts import map_texts

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# Every PII value contains one of these characters and extends at most this many characters before and after them.
_PII_HINT_PATTERN = "[0-9@]"
_REACH_BEFORE, _REACH_AFTER = 64, 256
_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = PII_KINDS,
    spans: str | None = None,
    inverse: bool = False,
) -> DataFrame:
    """Replace every valid PII value of the given ``kinds`` in the ``text`` column with its pseudonym.

    Card numbers must pass the Luhn check, and IBANs must have a valid checksum and their country's length. Dates must
    be valid and fall in 1900 to 2099; those with slashes and the year last are parsed month first. IPv4 addresses and
    US social security numbers must be in range. Phone numbers and e-mail addresses are matched by pattern. Both ends of
    a range are included. Pseudonyms pass the same validation, and values that fail it are left unchanged. With
    ``inverse``, pseudonyms are restored to their original values.

    ``spans`` names a column to add or replace with the ``kind``, ``start`` (zero-based) and ``end`` (exclusive) of each
    replacement in the new text. All rows and all other columns are preserved. Texts are searched in full, and null or
    empty texts are returned unchanged with no spans. Empty input gives empty output.
    """
    if not key:
        raise ValueError("The key is empty")
    if unknown_kinds := set(kinds) - set(PII_KINDS):
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown_kinds)}")
    cipher = Cipher(key, inverse)
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def rewrite_batch(texts: list[bytes]) -> list[tuple]:
        return [
            rewrite(text.decode(errors="replace"), cipher, formats) for text in texts
        ]

    result_col = temp_column_name()
    rewritten = docs.withColumn(
        result_col,
        map_texts(
            rewrite_batch,
            _RESULT_SCHEMA,
            f"if(text RLIKE '{_PII_HINT_PATTERN}', text, '')",
        ),
    )
    span_cols = {spans: f"{result_col}.spans"} if spans else {}
    return with_columns(
        rewritten, text=f"coalesce({result_col}.text, text)", **span_cols
    ).drop(result_col)


def rewrite(
    text: str, cipher: Cipher, formats: Sequence[IdentifierFormat] = FORMATS
) -> tuple[str | None, list[tuple]]:
    """Return the pseudonymized text, or None if no PII is found, and the ``(kind, start, end)`` of each replacement."""
    segments = []
    spans = []
    cursor = 0
    output_length = 0
    for region_start, region_end in _find_candidate_regions(text):
        for start, end, kind, pseudonym in _find_replacements(
            text, region_start, region_end, cipher, formats
        ):
            segments += [text[cursor:start], pseudonym]
            output_length += start - cursor + len(pseudonym)
            spans.append((kind, output_length - len(pseudonym), output_length))
            cursor = end
    return ("".join([*segments, text[cursor:]]) if spans else None), spans


def _find_candidate_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the disjoint regions that may contain PII. The format regexes are too slow to run over the full text."""
    for cluster in re.finditer(
        f"{_PII_HINT_PATTERN}(?:[^0-9@]{{0,{_REACH_BEFORE + _REACH_AFTER}}}+{_PII_HINT_PATTERN})*+",
        text,
    ):
        yield max(0, cluster.start() - _REACH_BEFORE), cluster.end() + _REACH_AFTER


def _find_replacements(
    text: str,
    region_start: int,
    region_end: int,
    cipher: Cipher,
    formats: Sequence[IdentifierFormat],
) -> list[tuple]:
    """Return sorted, non-overlapping ``(start, end, kind, pseudonym)`` tuples for the valid PII in one region."""
    replacements = []
    covered = bytearray(region_end - region_start)
    for fmt in formats:
        position = region_start
        while match := fmt.pattern.search(text, position, region_end):
            position = match.start() + 1
            for candidate in fmt.readings(match):
                start, end = candidate.span()
                if not any(covered[start - region_start : end - region_start]) and (
                    pseudonym := fmt.rewrite(candidate, cipher)
                ):
                    replacements.append((start, end, fmt.kind, pseudonym))
                    covered[start - region_start : end - region_start], position = (
                        b"\1" * (end - start),
                        end,
                    )
                    break
    return sorted(replacements)
