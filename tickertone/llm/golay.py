"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance three of exactly one of the 4,096 codewords. A fingerprint is split into
three segments. Each decodes to the index of its nearest codeword, and words one or two bits away decode to a few more.

A fingerprint is indexed by its home keys and queries with its probe keys. If two fingerprints differ in at most ``d``
bits, either one segment is equal, or all segments differ and so two of them differ in at most ``(d - 1) // 2`` bits
each. There is one key for each raw segment, and one for each pair of segments, built from their codeword indices. In
both cases, one of the two fingerprints probes a home key of the other.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

GENERATOR_POLYNOMIAL = 0b110001110101
"""The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1."""

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = 12
RADIUS = 3

SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""The bit offset and width of each segment. Segments are zero-padded to 23 bits."""

MAX_DISTANCE = 6


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def bit_patterns(width: int, max_weight: int) -> np.ndarray:
    """Return all ``width``-bit words with a Hamming weight of at most ``max_weight``."""
    masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            reduce(xor, subset, 0)
            for weight in range(max_weight + 1)
            for subset in combinations(masks, weight)
        ]
    )


class GolayKeys:
    """Generates join keys such that any two fingerprints within Hamming distance ``max_distance`` share a key."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
        error_patterns = bit_patterns(WORD_BITS, RADIUS)
        self._errors = error_patterns[np.argsort(syndromes(error_patterns))]
        self._pairs = (
            list(combinations(range(len(SEGMENTS)), 2))
            if max_distance >= len(SEGMENTS)
            else []
        )
        self._nearby = [
            self._index_changes(width, max(max_distance - 1, 0) // 2)
            for _, width in SEGMENTS
        ]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the codeword nearest to each word."""
        return (words ^ self._errors[syndromes(words)]) >> CHECK_BITS

    def __call__(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays with each probe's fingerprint index, its key, and whether that is also a home key."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS
        ]
        tables = [
            (np.arange(len(segment)), segment, np.ones(len(segment), bool))
            for segment in segments
        ]
        for upper, lower in self._pairs:
            home_keys = self.decode(segments[upper]) << INDEX_BITS | self.decode(
                segments[lower]
            )
            upper_deltas, lower_deltas = (
                self._nearby[side][syndromes(segments[side])] for side in (upper, lower)
            )
            probe_keys = home_keys[:, None, None] ^ (
                upper_deltas[:, :, None] << INDEX_BITS | lower_deltas[:, None, :]
            )
            # Matching is symmetric, so only the fingerprint with the smaller home key needs to probe.
            mask = probe_keys >= home_keys[:, None, None]
            row_indices = np.nonzero(mask)[0]
            tables.append(
                (
                    row_indices,
                    probe_keys[mask],
                    probe_keys[mask] == home_keys[row_indices],
                )
            )
        row_indices, keys, is_home = zip(*tables)
        keys = [key | table_id << 2 * INDEX_BITS for table_id, key in enumerate(keys)]
        return (
            np.concatenate(row_indices),
            np.concatenate(keys).astype(np.int32),
            np.concatenate(is_home),
        )

    def _index_changes(self, width: int, max_flips: int) -> np.ndarray:
        """Return, per syndrome, the distinct XOR deltas of the codeword index under up to ``max_flips`` bit flips.

        Rows are padded with -1. The code is linear, so the deltas depend only on a word's error pattern.
        """
        deltas = np.sort(
            self.decode(self._errors[:, None] ^ bit_patterns(width, max_flips)), axis=1
        )
        deltas[:, 1:][deltas[:, 1:] == deltas[:, :-1]] = -1
        deltas.sort(axis=1)
        return deltas[:, (deltas >= 0).any(axis=0)]
