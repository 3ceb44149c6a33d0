"""Keyed permutations of any integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from math import isqrt

_ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``. Each key, tweak and size yields an independent permutation.

    The input is split into two digits in the smallest base whose square covers the range, and each round adds a keyed
    hash of one digit to the other. Out-of-range results are permuted again until they are in range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._base = isqrt(size - 1) + 1
        self._n_bytes = self._base.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}\0{size:x}\0".encode()
        )

    def __call__(self, number: int, inverse: bool = False) -> int:
        if not 0 <= number < self._size:
            raise ValueError("The number lies outside the permuted range")
        permute = self._backward if inverse else self._forward
        number = permute(number)
        while number >= self._size:
            number = permute(number)
        return number

    def _forward(self, number: int) -> int:
        left, right = divmod(number, self._base)
        for round_index in range(_ROUNDS):
            left, right = right, (left + self._hash(round_index, right)) % self._base
        return left * self._base + right

    def _backward(self, number: int) -> int:
        left, right = divmod(number, self._base)
        for round_index in reversed(range(_ROUNDS)):
            left, right = (right - self._hash(round_index, left)) % self._base, left
        return left * self._base + right

    def _hash(self, round_index: int, digit: int) -> int:
        """Compute the round function. Eight extra digest bytes make the modulo bias negligible."""
        state = self._keyed.copy()
        state.update(bytes([round_index]) + digit.to_bytes(self._n_bytes))
        return int.from_bytes(state.digest(self._n_bytes + 8))
