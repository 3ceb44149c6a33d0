"""Vectorized word splitting and substring hashing over a batch of texts stored as one code point array."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def casefold_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated lowercase code points and the start offset of each text.

    Characters other than letters, marks and digits map to 0, and each text is followed by a 0 separator. The last start
    offset is the total length. Character offsets within a text are preserved.
    """
    decoded = [text.decode(errors="replace") + " " for text in texts]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.bincount(codes).astype(np.uint32)
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in map(chr, present)
    ]
    return lookup[codes], np.cumsum([0, *map(len, decoded)])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned values, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SubstringHashes:
    """Computes the 64-bit polynomial hash of any substring of an array in constant time."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.outer(*_power_tables(_BASE, len(codes))).ravel()[
            : len(codes) + 1
        ]
        self._sums[1:] *= codes
        np.cumsum(self._sums, out=self._sums)
        self._far_back, self._near_back = _power_tables(_INVERSE_BASE, len(codes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse_powers = (
            self._far_back[starts + 1 >> 10] * self._near_back[starts + 1 & 1023]
        )
        return splitmix64((self._sums[ends] - self._sums[starts]) * inverse_powers)


def _power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two tables: every 1024th power of ``base`` up to ``max_exponent``, and its first 1024 powers.

    Any power in range is the product of one entry from each table.
    """
    coarse = np.uint64(pow(base, 1024, 1 << 64))
    fine = np.uint64(base)
    return coarse ** np.arange(
        (max_exponent >> 10) + 1, dtype=np.uint64
    ), fine ** np.arange(1024, dtype=np.uint64)
