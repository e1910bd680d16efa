"""Vectorised varint encoding and decoding for lists of non-negative integers.

The format is LEB128: seven bits per byte, least significant first, with the high bit as the continuation flag. Small
integers take one byte, and concatenated binary values can be decoded as a single stream.
"""

import numpy as np
import pyarrow as pa

from tickertone.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

_SIZE_LIMITS = 1 << 7 * np.arange(1, 9)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice ``values[offsets[i]:offsets[i + 1]]`` as one binary value."""
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(_SIZE_LIMITS, values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        continued = np.flatnonzero(values > 127)
        data[positions] = values & 127
        data[positions[continued]] |= 128
        positions = positions[continued] + 1
        values = values[continued] >> 7
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode all binary values into one flat array of integers."""
    data = get_bytes_and_offsets(encoded)[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        # Decode backwards. Index -1 wraps to the last byte, which is safe because that byte also terminates a varint.
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
