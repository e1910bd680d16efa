"""Vectorized processing of DataFrame text columns in batches of a few megabytes."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import Fields, to_ddl

SLICE_BYTES = 512 * 1024
"""Target number of text bytes a task processes at once. A longer text gets its own slice and is never split."""

NON_WHITESPACE_PATTERN = rb"[^\x20\x09-\x0D]"

UNICODE_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""The characters with Unicode's White_Space property, for use in a character class."""

Kernel = Callable[..., Sequence[pa.Array | np.ndarray]]


def to_valid_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel_factory: Callable[[], Kernel],
    fields: Fields,
) -> DataFrame:
    """Add or replace the columns in ``fields`` using an Arrow UDF, without a shuffle.

    Each task calls ``kernel_factory`` once. The resulting kernel takes one array per column in ``inputs`` and
    returns one array per column in ``fields``. The first input must contain strings or lists.
    """

    @F.arrow_udf(to_ddl(fields))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch.flatten()
            for row_slice in slice_by_size(columns[0]):
                yield pa.StructArray.from_arrays(
                    kernel(*(column[row_slice] for column in columns)),
                    names=list(fields),
                )

    # Spark does not push filters through a generator, so filtering the result cannot run the kernel twice.
    passthrough_columns = [
        df[f"`{name.replace('`', '``')}`"] for name in df.drop(*fields).columns
    ]
    return df.select(
        *passthrough_columns, F.inline(F.array(compute(F.struct(*inputs))))
    )


def slice_by_size(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of approximately ``size`` bytes or list elements each."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_int_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of arrays to an Arrow array of int32 lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).astype(np.int32),
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets into that buffer."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode ``values`` as zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Words:
    """A flat array of words from multiple texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_byte_pattern: bytes = NON_WHITESPACE_PATTERN
    ) -> "Words":
        """Tokenize texts into maximal sequences of bytes matching the character class ``word_byte_pattern``."""
        data, offsets = get_bytes_and_offsets(texts)
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[
            list(b"".join(re.findall(word_byte_pattern, bytes(range(256)))))
        ] = 1
        is_word_byte = np.frombuffer(
            data.tobytes().translate(lookup_table.tobytes()), bool
        )
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = data[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        )
        return cls(values, np.searchsorted(np.flatnonzero(is_word_start), offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def windows(self, lengths: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window. ``lengths`` may vary per text."""
        counts = np.maximum(self.counts - np.maximum(lengths, 1) + 1, 0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return text_indices, (self.bounds - lengths_to_offsets(counts))[
            text_indices
        ] + np.arange(len(text_indices))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the space-joined words in each range from ``starts`` to ``ends`` (exclusive)."""
        all_words = pa.LargeListArray.from_arrays([0, len(self.values)], self.values)
        joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
            0
        ].as_py()
        offsets = get_bytes_and_offsets(self.values)[1] + np.arange(
            len(self.values) + 1
        )
        return (
            joined[start:end]
            for start, end in zip(
                offsets[starts].tolist(), (offsets[ends] - 1).tolist()
            )
        )

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words and each word's index into those hashes."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64),
            encoded.indices.to_numpy(),
        )
