"""Lossless approximate matching of passages, using the q-gram filter of Rasmussen, Stoye and Myers (2006).

By the q-gram lemma, one edit changes at most q of a passage's q-grams. A passage of m characters that matches with at
most k edits therefore shares at least m + 1 - q(k + 1) q-grams with the text. These hits lie on at most k + 1 adjacent
diagonals, where a diagonal is the text position minus the passage position. Only bands of diagonals that reach this
threshold need to be aligned.

The lemma also holds for q-grams sampled with stride s, of which one edit changes at most ceil(q / s). Two filter stages
use that form. The first looks up long q-grams, which rarely match by chance, to find candidate bands. A single shared
phrase can pass that stage, so the second counts half-length q-grams in the candidate bands only and requires most of
them to match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillcast.llm.kernels.characters import casefold_code_points, concat_ranges

_HITS_AT_ONCE = 1 << 20
_BANDS_AT_ONCE = 1 << 12
_LEAST_SPARSE_HITS = 3
_OUTSIDE = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a text.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one separator. Every sliding
    window of ``passage_chars`` characters in an item is a passage; a shorter item is a single passage. A passage
    matches a substring of any length if their edit distance is at most ``error_rate`` times the passage length. An
    item too short to be allowed one edit must match on word boundaries. ``q`` affects performance but not results.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (self.passage_chars >= 1 and 0 <= self.error_rate < 0.5 and self.q >= 1):
            raise ValueError(f"Impossible rule: {self}")


class _NormalizedTexts:
    """Texts with separators collapsed and trimmed, plus a mapping from each character to its original offset."""

    def __init__(self, texts: Sequence[bytes]):
        codes, self._original_starts = casefold_code_points(texts)
        in_word = codes != 0
        self._origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        self.codes = codes[self._origins]
        boundaries = np.searchsorted(self._origins, self._original_starts)
        self.starts = boundaries[:-1]
        self.ends = np.maximum(boundaries[1:] - 1, boundaries[:-1])

    def offset(self, text: int, position: int) -> int:
        return int(self._origins[position] - self._original_starts[text])


class PassageIndex:
    """Hash index of the q-grams of a set of items. Collisions only add hits, so they cause no false negatives.

    A passage is identified by the offset of its first character in the concatenated items.
    """

    def __init__(self, items: Sequence[bytes], rule: MatchRule):
        normalized = _NormalizedTexts(items)
        item_lengths = normalized.ends - normalized.starts
        self._codes = normalized.codes
        self._starts = normalized.starts
        self._lengths = np.minimum(item_lengths, rule.passage_chars)
        self._passage_counts = item_lengths - self._lengths + 1
        self._budgets = (self._lengths * rule.error_rate + 1e-9).astype(np.int64)
        self._stands_alone = (
            (self._budgets == 0) & (self._passage_counts == 1) & (rule.error_rate > 0)
        )
        self._longest, self._most_edits = rule.passage_chars, int(
            self._budgets.max(initial=0)
        )
        # The lemma only guarantees a shared q-gram up to this length, so short passages need separate tables.
        gram_lengths = np.minimum(rule.q, self._lengths // (self._budgets + 1))
        strides = np.ones_like(item_lengths)
        for stride in range(2, rule.q + 1):
            strides[self._least_hits(gram_lengths, stride) >= _LEAST_SPARSE_HITS] = (
                stride
            )
        self._opening_hits = self._least_hits(gram_lengths, strides)
        self._half_hits = self._least_hits(
            _half_length(gram_lengths), _half_length(gram_lengths)
        )
        self._tables = [
            _QGramTable(
                self._codes,
                self._starts[mask],
                item_lengths[mask],
                strides[mask],
                int(q),
            )
            for q in np.unique(gram_lengths[gram_lengths > 0])
            for mask in [gram_lengths == q]
        ]

    def search(
        self, texts: Sequence[bytes]
    ) -> list[list[tuple[int, int, int, int, float]]]:
        """For each text, return ``(item, start, end, edits, coverage)`` for every matching item.

        Only the best match of each passage is used: fewest edits, then earliest. The offsets span those matches,
        ``edits`` is their minimum edit distance, and ``coverage`` is the fraction of the item's passages that matched.
        """
        text = _NormalizedTexts(texts)
        results = [[] for _ in texts]
        for batch in (
            batch for table in self._tables for batch in self._best_places(text, table)
        ):
            for group_start, group_end in pairwise(
                [*_group_starts(batch[:2]), batch.shape[1]]
            ):
                (text_id, item), (edits, starts, ends) = (
                    batch[:2, group_start].tolist(),
                    batch[3:, group_start:group_end],
                )
                start = text.offset(text_id, max(starts.min(), text.starts[text_id]))
                end = text.offset(text_id, min(ends.max(), text.ends[text_id]) - 1) + 1
                results[text_id].append(
                    (
                        item,
                        start,
                        end,
                        int(edits.min()),
                        len(edits) / int(self._passage_counts[item]),
                    )
                )
        return [sorted(matches) for matches in results]

    def _least_hits(self, q: np.ndarray, stride: np.ndarray | int) -> np.ndarray:
        """Return each item's minimum number of q-gram hits in a matching passage, sampling at the given ``stride``."""
        return (self._lengths - q + 1) // stride - self._budgets * -(-q // stride)

    def _best_places(
        self, text: _NormalizedTexts, table: _QGramTable
    ) -> Iterator[np.ndarray]:
        """Yield each passage's best match, in batches of (text, item, passage, edits, start, end).

        A text's matches are buffered until the scan has moved past it, so they are never split across batches.
        """
        overlap = self._longest + 3 * (self._most_edits + 1)
        best = np.empty((6, 0), np.int64)
        bloom_filters = _window_bloom_filters(
            _marks(text.codes, _half_length(table.q)), 3 * self._most_edits + 1
        )
        for positions, item_offsets in table.hits(text.codes, overlap):
            is_final = text.ends[best[0]] + overlap < positions[0]
            yield best[:, is_final]
            candidate_runs = self._open_bands(positions, item_offsets, table.q)
            filtered_runs = [
                self._recount(candidate_runs[:, batch], table, bloom_filters)
                for batch in _batches(candidate_runs.shape[1])
            ]
            bands = self._with_close_cores(
                text,
                self._in_texts(
                    text, np.hstack([candidate_runs[:, :0], *filtered_runs])
                ),
            )
            best = np.hstack([best[:, ~is_final], *self._places(text, bands)])
            text_ids, _, passages, edits, starts, ends = best
            best = best[:, np.lexsort([-starts, ends, edits, passages, text_ids])]
            best = best[:, _group_starts(best[:3])]
        yield best

    def _open_bands(
        self, positions: np.ndarray, places: np.ndarray, q: int
    ) -> np.ndarray:
        """Return (lowest diagonal, start, end) for each run of passages that reaches the hit threshold in a band.

        Hits are grouped into bins of k + 1 diagonals. A band is two adjacent bins, so each hit counts in two bands;
        the lowest bit of its key is set for the band that starts with its bin. Hits that all lie in a band's second
        bin are handled by the next band.
        """
        width = self._most_edits + 1
        shift = len(self._codes) + width
        keys = ((positions - places + shift) // width << 32 | places) << 1
        keys = np.sort(np.concatenate([keys + 1, keys - (2 << 32)]))
        bands, starts, ends = self._slide(keys >> 1, keys & 1, self._opening_hits, q)
        return np.stack([bands * width - shift - self._most_edits, starts, ends])

    def _recount(
        self, runs: np.ndarray, table: _QGramTable, bloom_filters: np.ndarray
    ) -> np.ndarray:
        """Narrow the runs to passages that also reach the hit threshold for non-overlapping half-length q-grams."""
        diagonals, starts, ends = runs
        q = _half_length(table.q)
        n_grams = (ends - starts - 1 + self._lengths[self._items_at(starts)]) // q
        run_ids = np.repeat(np.arange(len(starts)), n_grams)
        item_offsets = starts[run_ids] + q * concat_ranges(
            np.zeros_like(n_grams), n_grams
        )
        bloom_bits = bloom_filters.take(
            item_offsets + diagonals[run_ids], axis=1, mode="clip"
        ) >> table.half_marks.take(item_offsets, axis=1)
        hits = (run_ids << 32 | item_offsets)[bloom_bits[0] & bloom_bits[1] & 1 == 1]
        run_ids, new_starts, new_ends = self._slide(
            hits, np.ones_like(hits), self._half_hits, q
        )
        return np.stack(
            [
                diagonals[run_ids],
                np.maximum(new_starts, starts[run_ids]),
                np.minimum(new_ends, ends[run_ids]),
            ]
        )

    def _slide(
        self, hits: np.ndarray, is_anchor: np.ndarray, min_hits: np.ndarray, q: int
    ) -> tuple[np.ndarray, ...]:
        """Return (band, start, end) for runs of passages with their item's ``min_hits``, including an anchor hit.

        ``hits`` must be sorted, with the band in the high 32 bits and the item offset in the low 32. For a threshold
        of t, a passage qualifies if it contains both hit i and hit i + t - 1 for some i.
        """
        min_threshold = min_hits[min_hits > 0].min()
        first_hits = np.flatnonzero(
            hits[min_threshold - 1 :] - hits[: max(0, len(hits) - min_threshold + 1)]
            < self._longest
        )
        base_keys = hits[first_hits] >> 32 << 32
        items = self._items_at(hits[first_hits] & 0xFFFFFFFF)
        last_hits = first_hits + min_hits[items] - 1
        anchor_cumsum = np.cumsum(is_anchor)
        base_keys += self._starts[items]
        starts = np.maximum(
            hits.take(last_hits, mode="clip") + q - self._lengths[items], base_keys
        )
        ends = np.minimum(hits[first_hits] + 1, base_keys + self._passage_counts[items])
        has_anchor = (
            anchor_cumsum.take(last_hits, mode="clip")
            > anchor_cumsum[first_hits] - is_anchor[first_hits]
        )
        starts, ends = (
            bound[(last_hits < len(hits)) & (starts < ends) & has_anchor]
            for bound in (starts, ends)
        )
        # Merge intervals. Both bounds are non-decreasing, so a new run begins where a start exceeds the previous end.
        is_run_start = starts > np.append(-1, ends)[:-1]
        starts, ends = starts[is_run_start], ends[np.roll(is_run_start, -1)]
        return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

    def _items_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, places, "right") - 1

    def _in_texts(self, text: _NormalizedTexts, runs: np.ndarray) -> np.ndarray:
        """Expand the runs into one (text, item, passage, lowest diagonal) column per passage and overlapping text."""
        diagonals, starts, ends = runs
        counts = np.maximum(ends - starts, 0)
        items = np.repeat(self._items_at(starts), counts)
        passages = concat_ranges(starts, counts)
        diagonals = np.repeat(diagonals, counts) + passages
        # A band near the end of one text may also overlap the next.
        first_text_ids = np.searchsorted(text.ends, diagonals, "right")
        n_texts = (
            np.searchsorted(
                text.starts,
                diagonals + self._lengths[items] + 3 * (self._most_edits + 1),
            )
            - first_text_ids
        )
        bands = np.vstack(
            [
                concat_ranges(first_text_ids, n_texts),
                np.repeat([items, passages, diagonals], n_texts, axis=1),
            ]
        )
        return bands[:, np.argsort(bands[0], kind="stable")]

    def _with_close_cores(
        self, text: _NormalizedTexts, bands: np.ndarray
    ) -> np.ndarray:
        """Drop groups of adjacent passages whose shared substring (core) exceeds the edit budget, as none can match."""
        text_ids, items, passages, diagonals = bands
        group_starts = _group_starts(
            np.stack(
                [text_ids, items, diagonals - passages, 2 * passages // self._longest]
            )
        )
        counts = np.diff(group_starts, append=len(text_ids))
        cores = bands[:, group_starts + counts - 1]
        within_budget = np.zeros(len(group_starts), bool)
        core_lengths = passages[group_starts] + self._lengths[cores[1]] - cores[2]
        for batch in _batches(len(group_starts)):
            for aligned, *_ in self._align(text, cores[:, batch], core_lengths[batch]):
                within_budget[batch.start + aligned] = True
        return bands[:, np.repeat(within_budget, counts)]

    def _places(
        self, text: _NormalizedTexts, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify the candidate bands, yielding matches in batches of (text, item, passage, edits, start, end)."""
        for batch in _batches(bands.shape[1]):
            exact_band_ids, exact_matches = self._find_copies(text, bands[:, batch])
            yield exact_matches
            remaining = np.delete(bands[:, batch], exact_band_ids, axis=1)
            remaining = remaining[:, self._budgets[remaining[1]] > 0]
            for aligned, *alignment in self._align(
                text, remaining, self._lengths[remaining[1]]
            ):
                yield np.vstack([remaining[:3, aligned], *alignment])

    def _find_copies(
        self, text: _NormalizedTexts, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of bands with an exact match, which need no alignment, and the earliest match in each."""
        text_ids, items, passages, diagonals = bands
        lengths = self._lengths[items]
        starts = diagonals + np.arange(3 * self._most_edits + 1)[:, None]
        in_bounds = (starts >= text.starts[text_ids]) & (
            starts + lengths <= text.ends[text_ids]
        )
        active, diagonal_offsets = np.nonzero(in_bounds.T)
        starts = starts[diagonal_offsets, active]
        for row in range(lengths.max()):
            char_offsets = np.minimum(row, lengths[active] - 1)
            is_equal = (
                text.codes[starts + char_offsets]
                == self._codes[passages[active] + char_offsets]
            )
            active = active[is_equal]
            starts = starts[is_equal]
        # Index -1 wraps to the last text's trailing separator, which also acts as the boundary before the first text.
        on_word_boundaries = (text.codes[starts - 1] == 0) & (
            text.codes[starts + lengths[active]] == 0
        )
        accepted = on_word_boundaries | ~self._stands_alone[items[active]]
        exact_band_ids, earliest = np.unique(active[accepted], return_index=True)
        starts = starts[accepted][earliest]
        return exact_band_ids, np.vstack(
            [
                bands[:3, exact_band_ids],
                np.zeros_like(starts),
                starts,
                starts + lengths[exact_band_ids],
            ]
        )

    def _align(
        self, text: _NormalizedTexts, bands: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (band, edits, start, end) for the best alignments of ``lengths`` characters within budget.

        Computes banded edit distance, vectorized across bands, one passage character at a time. Each DP cell stores
        its edit count times the band width, plus a remainder that encodes the start of its alignment. A band is pruned
        once all its cells exceed the edit budget.
        """
        text_ids, items, passages, diagonals = bands
        width = 3 * self._most_edits + 1
        diagonal_offsets = np.arange(width, dtype=np.int32)[:, None]
        positions = diagonals + np.arange(self._longest + width)[:, None]
        in_bounds = (positions >= text.starts[text_ids]) & (
            positions < text.ends[text_ids]
        )
        window = np.where(in_bounds, text.codes.take(positions, mode="clip"), _OUTSIDE)
        cells = np.repeat(width - 1 - diagonal_offsets, len(passages), axis=1)
        active = np.arange(len(passages))
        for row in range(self._longest):
            if not len(active):
                return
            mismatches = (
                window[row : row + width, active] != self._codes[passages[active] + row]
            )
            next_cells = cells + np.int32(width) * mismatches
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - diagonal_offsets * width)
                + diagonal_offsets * width
            )
            within_budget = cells.min(axis=0) // width <= self._budgets[items[active]]
            complete = lengths[active] == row + 1
            if (matched := within_budget & complete).any():
                best_offset = (cells[:, matched] // width).argmin(axis=0)
                band = active[matched]
                edits, remainder = np.divmod(cells[best_offset, matched], width)
                start = diagonals[band] + width - 1 - remainder
                end = diagonals[band] + best_offset + row + 1
                yield band, edits, start, end
            active = active[within_budget & ~complete]
            cells = cells[:, within_budget & ~complete]


class _QGramTable:
    """Inverted index from q-gram hash to item offsets, with each item sampled at its own stride."""

    def __init__(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        strides: np.ndarray,
        q: int,
    ):
        n_grams = (lengths - q) // strides + 1
        self.q = q
        self.half_marks = _marks(codes, _half_length(q))
        self._bits = min(24, int(n_grams.sum()).bit_length() + 4)
        item_offsets = np.repeat(starts, n_grams) + np.repeat(
            strides, n_grams
        ) * concat_ranges(np.zeros_like(n_grams), n_grams)
        buckets = self._buckets(codes)[item_offsets]
        self._places = item_offsets[np.argsort(buckets, kind="stable")]
        self._edges = np.zeros((1 << self._bits) + 1, np.int32)
        np.add.at(self._edges, buckets + 1, 1)
        self._used = self._edges[1:] > 0
        np.cumsum(self._edges, out=self._edges)

    def hits(
        self, codes: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text positions, item offsets) of q-gram hits, in chunks that share ``overlap`` text positions."""
        buckets = self._buckets(codes)
        positions = np.flatnonzero(self._used.take(buckets))
        buckets = buckets[positions]
        bucket_starts = self._edges.take(buckets)
        counts = self._edges.take(buckets + 1) - bucket_starts
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(counts) // _HITS_AT_ONCE, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(positions)]):
            chunk = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            yield np.repeat(positions[chunk], counts[chunk]), self._places[
                concat_ranges(bucket_starts[chunk], counts[chunk])
            ]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return _hashes(codes, self.q) >> (32 - self._bits)


def _half_length(q: np.ndarray | int) -> np.ndarray:
    return np.maximum(1, q // 2)


def _hashes(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(codes) - q + 1), np.uint32)
    for shift in range(q):
        hashes += codes[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _marks(codes: np.ndarray, q: int) -> np.ndarray:
    """Return two Bloom filter bit indices (0-63) for the q-gram at each position."""
    hashes = _hashes(codes, q)
    return np.stack([(hashes >> shift).astype(np.uint8) & 63 for shift in (26, 20)])


def _window_bloom_filters(bit_indices: np.ndarray, width: int) -> np.ndarray:
    """Build a two-word Bloom filter per position, covering the window of ``width`` positions that starts there."""
    words, covered = np.uint64(1) << bit_indices, 1
    while covered < width:
        step = min(covered, width - covered)
        for word in words:
            word[:-step] |= word[step:]
        covered += step
    return words


def _batches(n_bands: int) -> Iterator[slice]:
    return (
        slice(start, start + _BANDS_AT_ONCE)
        for start in range(0, n_bands, _BANDS_AT_ONCE)
    )


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal columns. The first row must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
