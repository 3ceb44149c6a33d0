"""Trigram extraction, shard assignment, and modified Kneser-Ney estimation (Chen and Goodman, 1998).

N-grams are stored as tables with one column per word. The interpolated probability of ``w`` after ``u v`` is written as

    backoff(u v) * backoff(v) * (p(w) + discounted(v w) / mass(v) + discounted(u v w) / (mass(u v) * backoff(v)))

where ``discounted`` is an n-gram's count minus its discount, ``mass`` is the sum of the discounts of a context's
successors, and ``backoff`` is that mass as a fraction of the context's total count, i.e. the weight of the lower order.
This factorization into a backoff factor and a bracketed n-gram term lets contexts and n-grams live in different shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillcast.llm.kernels.bundles import Counts, HashLookup, hash_keys
from tillcast.llm.kernels.characters import SubstringHashes, find_runs

# The discounts depend on how many n-grams occur one to four times, so higher counts share the last class.
N_COUNT_CLASSES = 6

_BOUNDARY = 0
_RARE_FLAG = 1 << 48


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with a boundary marker after each text, and each text's token count including the marker.

    Words are split on whitespace and control characters. Case and punctuation are preserved.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    starts, ends = find_runs(data > ord(" "))
    hashes = SubstringHashes(data)(starts, ends).view(np.int64)
    text_ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return np.insert(hashes, text_ends, _BOUNDARY), np.diff(text_ends, prepend=0) + 1


@dataclass(frozen=True)
class ShardLayout:
    """Assigns contexts and rare words to shards. ``frequent`` holds the frequent words' hashes, most frequent first.

    Context shards are range-partitioned. Each frequent word covers a range as wide as its count, delimited by
    ``edges``, each rare word maps to a single position, and a new shard starts every ``shard_words`` positions. A
    context is hashed to a position in its second word's range, which keeps these shards balanced. Word shards are
    numbered after the context shards and hash-partition the rare words.
    """

    frequent: np.ndarray
    edges: np.ndarray
    n_words: int
    shard_words: int

    @property
    def context_shards(self) -> range:
        """The shards that hold the contexts and the trigrams ending in a frequent word."""
        return range(int(self.edges[-1]) // self.shard_words + 1)

    @property
    def word_shards(self) -> range:
        """The shards that hold the trigrams ending in a rare word."""
        return range(len(self.context_shards), self.n_words // self.shard_words + 2)

    @property
    def no_word(self) -> int:
        """A sentinel rank that belongs to no word and therefore matches no n-gram."""
        return len(self.frequent)

    def trigrams(self, hashes: np.ndarray) -> np.ndarray:
        """Return the trigram ending at each token from ``hash_words``, left-padding texts with two boundary markers.

        Frequent words are encoded by rank, which compresses well, and rare words by 48 bits of their hash.
        """
        ranks = self._ranks.get_indexer(hashes)
        last = np.where(ranks < 0, hashes & _RARE_FLAG - 1 | _RARE_FLAG, ranks)
        middle = np.roll(last, 1)
        return np.stack(
            [
                np.where(np.roll(hashes, 1) == _BOUNDARY, middle, np.roll(last, 2)),
                middle,
                last,
            ]
        )

    def shard_of_trigram(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard that stores each trigram's count."""
        return np.where(
            is_rare(trigrams[2]),
            self.shard_of_rare_word(trigrams[2]),
            self.shard_of_context(trigrams[:2]),
        )

    def shard_of_context(self, contexts: np.ndarray) -> np.ndarray:
        """Return the shard of each two-word context, or the first shard of each one-word context."""
        start, width = self._extent(contexts[-1])
        fraction = (hash_keys(contexts) >> 11) / (1 << 53) if len(contexts) == 2 else 0
        return (start + (fraction * width).astype(np.int64)) // self.shard_words

    def shard_of_rare_word(self, words: np.ndarray) -> np.ndarray:
        """Return the shard that holds all trigrams ending in each rare word."""
        return self.word_shards.start + words % len(self.word_shards)

    def shards_of_word(self, middle_word: int) -> range:
        """Return the shards that hold the contexts ending in the given word."""
        start, width = self._extent(middle_word)
        return range(
            start // self.shard_words, (start + width - 1) // self.shard_words + 1
        )

    def is_divided(self, middle_words: np.ndarray) -> np.ndarray:
        """Return whether the contexts ending in each word are split across multiple shards."""
        start, width = self._extent(middle_words)
        return start % self.shard_words + width > self.shard_words

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.frequent)

    def _extent(self, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        start = self.edges.take(words, mode="clip")
        end = self.edges.take(words + 1, mode="clip")
        return np.where(
            is_rare(words), words % (self.edges[-1] + 1), start
        ), np.maximum(end - start, 1)


def is_rare(words: np.ndarray | int) -> np.ndarray:
    """Return whether each encoded word is rare in, or absent from, the training corpus."""
    return words >= _RARE_FLAG


def continuations(ngrams: Counts) -> Counts:
    """Return continuation counts: the number of distinct words that precede each (n-1)-gram suffix."""
    return Counts.of(ngrams.keys[1:])


def aggregate_contexts(ngrams: Counts) -> Counts:
    """Group n-grams by context, returning the total count and the number of successors with counts of 1, 2 and 3+."""
    (counts,) = ngrams.sums
    return Counts.of(ngrams.keys[:-1], [counts, counts == 1, counts == 2, counts > 2])


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of the counts by count class."""
    return np.bincount(
        np.minimum(counts, N_COUNT_CLASSES - 1), minlength=N_COUNT_CLASSES
    )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters derived from ``classes``: the ``count_of_counts`` rows for unigrams, bigrams and trigrams."""

    classes: np.ndarray

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 1, 2 and 3+, falling back to 0.5, 1 and 1.5 if they cannot be estimated."""
        n = self.classes[order - 1, 1:5].astype(float)
        if n.all():
            estimates = (
                np.arange(1, 4)
                - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimates > 0).all():
                return estimates
        return np.arange(1, 4) / 2

    def word_probabilities(self, discounted_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, spreading the discount mass evenly over the vocabulary plus one unknown word."""
        n_words, n_bigrams = self.classes[:2].sum(axis=1)
        discount_mass = self.classes[0, 1:] @ self.discounts(1).take(
            range(N_COUNT_CLASSES - 1), mode="clip"
        )
        return (
            (discounted_counts + discount_mass / (n_words + 1)) / n_bigrams
            if n_bigrams
            else np.ones_like(discounted_counts)
        )


class BackoffWeights:
    """Computes the context-dependent terms from the ``aggregate_contexts`` of a shard's trigrams and bigrams."""

    def __init__(
        self, trigram_contexts: Counts, bigram_contexts: Counts, smoothing: Smoothing
    ):
        def build_lookup(contexts: Counts) -> HashLookup:
            discount_mass = sum(
                map(
                    np.multiply,
                    smoothing.discounts(len(contexts.keys) + 1),
                    contexts.sums[1:],
                )
            )
            return HashLookup(
                contexts.keys,
                discount_mass,
                discount_mass / contexts.sums[0],
                missing=1,
            )

        self._two_words = build_lookup(trigram_contexts)
        self._one_word = build_lookup(bigram_contexts)

    def __call__(
        self, trigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the backoff factor, the n-gram term's two divisors, and whether contexts ``u v`` and ``v`` were seen.

        An unseen context backs off entirely and has no counts to normalize, so its divisor is 1.
        """
        (v_mass, v_backoff), (uv_mass, uv_backoff) = self._one_word(
            trigrams[1:2]
        ), self._two_words(trigrams[:2])
        is_seen = np.stack([uv_backoff < 1, v_backoff < 1])
        return (
            uv_backoff * v_backoff,
            np.stack([v_mass, np.where(is_seen[0], uv_mass * v_backoff, 1)]),
            is_seen,
        )


class NgramEstimates:
    """Computes the n-gram term from the discounted counts of the n-grams ending in the predicted word."""

    def __init__(
        self, trigrams: Counts, bigrams: Counts, words: Counts, smoothing: Smoothing
    ):
        self._smoothing = smoothing
        self._kept = [
            HashLookup(
                ngrams.keys,
                ngrams.sums[0]
                - smoothing.discounts(len(ngrams.keys)).take(
                    ngrams.sums[0] - 1, mode="clip"
                ),
            )
            for ngrams in (trigrams, bigrams, words)
        ]

    def __call__(self, trigrams: np.ndarray, divisors: np.ndarray) -> np.ndarray:
        """Return the n-gram term for each trigram, given the divisors from ``BackoffWeights``."""
        trigram, bigram, unigram = (
            lookup(trigrams[start:])[0] for start, lookup in enumerate(self._kept)
        )
        return (
            self._smoothing.word_probabilities(unigram)
            + bigram / divisors[0]
            + trigram / divisors[1]
        )
