"""Hash sliding word windows over a block of texts, and remove selected windows from the texts."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillcast.llm.kernels.characters import SubstringHashes, concat_ranges, find_runs
from tillcast.llm.texts import build_struct_lists

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class WordWindows:
    """Sliding windows of ``size`` words within each text, identified by the index of their first word in the block."""

    def __init__(self, texts: list[bytes], size: int):
        self._size = size
        self._raw = b" ".join([*texts, b""])
        data = np.frombuffer(self._raw.translate(_WHITESPACE_TO_SPACE), np.uint8)
        keep_mask = data != ord(" ")
        self._word_starts, word_ends = find_runs(keep_mask)
        keep_mask[word_ends] = True
        # Normalize whitespace to exactly one space after each word, so that equal windows are equal substrings.
        self._spaced, self._places = data[keep_mask], np.cumsum(
            np.append(0, word_ends - self._word_starts + 1)
        )
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._first_words = np.searchsorted(self._word_starts, self._text_starts)
        self.all = concat_ranges(
            self._first_words[:-1], np.maximum(np.diff(self._first_words) - size + 1, 0)
        )

    def hashes(self) -> np.ndarray:
        """Return a fast 64-bit hash of each window. Collisions are possible."""
        return SubstringHashes(self._spaced)(
            self._places[self.all], self._places[self.all + self._size]
        )

    def digests(self) -> np.ndarray:
        """Return the 128-bit BLAKE2 digest of each window as two int64 columns."""
        digests = (
            blake2b(words, digest_size=16).digest()
            for words in self._words(self.all, self.all)
        )
        return np.fromiter(digests, "S16", len(self.all)).view("<i8").reshape(-1, 2)

    def passages(self, windows: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Merge consecutive windows into passages and return the first window and the words of each passage."""
        is_boundary = (
            np.diff(windows + self.locate(windows)[0], prepend=-2, append=-2) != 1
        )
        first_windows = windows[is_boundary[:-1]]
        return first_windows, pa.array(
            self._words(first_windows, windows[is_boundary[1:]]), pa.binary()
        )

    def locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and its word offset within that text."""
        text_idx = np.searchsorted(self._first_words, windows, "right") - 1
        return text_idx, windows - self._first_words[text_idx]

    def without(self, windows: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Remove the windows and return each text's ``content``, ``n_words``, ``n_removed`` and ``removed`` spans.

        Each word is removed together with its trailing whitespace.
        """
        n_words = len(self._word_starts)
        n_texts = len(self._text_starts) - 1
        coverage_deltas = np.bincount(windows, minlength=n_words + 1) - np.bincount(
            windows + self._size, minlength=n_words + 1
        )
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        # Insert an uncovered sentinel before each text so that spans never cross a text boundary.
        starts, ends = find_runs(np.insert(is_covered, self._first_words[:-1], False))
        padded_starts = self._first_words + np.arange(1, n_texts + 2)
        text_idx = np.searchsorted(padded_starts, starts, "right") - 1
        word_offsets = np.append(self._word_starts, len(self._raw))
        byte_starts = word_offsets[starts - text_idx - 1]
        byte_ends = np.minimum(
            word_offsets[ends - text_idx - 1], self._text_starts[text_idx + 1] - 1
        )
        remaining = b"".join(
            self._raw[start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, None])
        )
        bytes_removed_before = np.append(0, np.cumsum(byte_ends - byte_starts))[
            np.searchsorted(text_idx, np.arange(n_texts + 1))
        ]
        return {
            "content": pa.array(
                [
                    remaining[start : end - 1]
                    for start, end in pairwise(self._text_starts - bytes_removed_before)
                ]
            ),
            "n_words": np.diff(self._first_words),
            "n_removed": np.bincount(text_idx, ends - starts, n_texts).astype(np.int64),
            "removed": build_struct_lists(
                text_idx,
                n_texts,
                start=starts - padded_starts[text_idx],
                end=ends - padded_starts[text_idx],
            ),
        }

    def _words(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> Iterator[bytes]:
        normalized = self._spaced.tobytes()
        spans = zip(
            self._places[first_windows].data,
            self._places[last_windows + self._size].data,
        )
        return (normalized[start:end] for start, end in spans)
