"""Test that varint-encoded integer lists round-trip, both individually and as a batch."""

from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickertone.llm.batches import lengths_to_offsets
from tickertone.llm.varints import encode_varints, decode_varints

BOUNDARY_VALUES = st.sampled_from(
    [2**bits + delta for bits in range(7, 63, 7) for delta in (-1, 0)]
)


def pack_lists(int_lists):
    return encode_varints(
        np.array([*chain(*int_lists)], np.int64),
        lengths_to_offsets([len(values) for values in int_lists]),
    )


def test_encodes_as_leb128():
    assert pack_lists([[0, 127], [], [128, 624_485]]).to_pylist() == [
        b"\x00\x7f",
        b"",
        b"\x80\x01\xe5\x8e\x26",
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**63 - 1) | BOUNDARY_VALUES, max_size=6), max_size=6
    )
)
def test_integer_lists_round_trip(int_lists):
    encoded = pack_lists(int_lists)
    assert decode_varints(encoded).tolist() == [*chain(*int_lists)]
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(int_lists))
    ] == int_lists
