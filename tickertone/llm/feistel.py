"""A keyed permutation of ``range(size)``, computed element-wise without a lookup table or sort."""

import hashlib

import numpy as np

from tickertone.llm.batches import mix64

ROUNDS = 8


class FeistelPermutation:
    """A Feistel network over the smallest even number of bits that covers ``size``.

    Out-of-range outputs are permuted again until they are in range, which takes fewer than four iterations on
    average (cycle-walking; Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). Intended for
    shuffling, not for cryptographic use.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = np.uint64((1 << int(self._half)) - 1)
        self._keys = np.frombuffer(
            hashlib.blake2b(key.encode(), digest_size=8 * ROUNDS).digest(), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"values must be from 0 to {self._size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half
            right = values[pending] & self._mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & self._mask)
            values[pending] = right << self._half | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
