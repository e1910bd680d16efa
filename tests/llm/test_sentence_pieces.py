"""Test token IDs, byte spans and decoded text against the sentencepiece library."""

from functools import cache
from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df, collect_tuples
from tickertone.llm.queries import PIECE_MODEL, sentence_piece_round_trip
from tickertone.llm.sentence_pieces import SpanEncoder, decode_pieces, encode_pieces
from tickertone.llm.storage import vocabulary_path


def field(field_number, value):
    """Encode a protobuf field. Appending it to a serialized model overrides or extends the existing value."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def make_normalizer_spec(name, squeeze):
    character_map = (
        files("sentencepiece").joinpath(f"package_data/{name}.bin").read_bytes()
    )
    return field(3, field(2, character_map) + field(4, squeeze))


NORMALIZER_VARIANTS = {
    "as shipped": b"",
    "compatibility forms": make_normalizer_spec("nmt_nfkc", squeeze=1),
    "case folded, all spaces kept": make_normalizer_spec("nfkc_cf", squeeze=0),
    "no dummy space": make_normalizer_spec("nmt_nfkc_cf", squeeze=1)
    + field(3, field(3, 0)),
    "dummy space last": make_normalizer_spec("nfkc", squeeze=1)
    + field(2, field(24, 1)),
    "own symbol": make_normalizer_spec("nmt_nfkc_cf", squeeze=1)
    + field(1, field(1, "Aﬁ".encode()) + field(3, 4)),
}


@cache
def make_encoders(variant):
    model = (
        Path(vocabulary_path(PIECE_MODEL)).read_bytes() + NORMALIZER_VARIANTS[variant]
    )
    return SpanEncoder(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("variant", NORMALIZER_VARIANTS)
@settings(database=None, deadline=None, max_examples=150)
@given(st.text("  \t\n\x00\x07aAẹ́ﬁ½¨ｶﾞ▁​　ﷺ가𠀀") | st.text())
@example(" ".join(filter(None, EDGE_CASE_TEXTS)))
def test_ids_and_byte_spans_match_sentencepiece(variant, text):
    encoder, reference = make_encoders(variant)
    ids, offsets = encoder.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets[:-1], offsets[1:])) == expected["offsets"]


def test_spans_map_normalized_characters_to_source_text():
    source = "  ﬁne   ＯＫ ".encode()
    encoder, reference = make_encoders("compatibility forms")
    ids, offsets = encoder.encode(source)
    spans = [source[start:end].decode() for start, end in zip(offsets, offsets[1:])]
    assert list(zip(reference.id_to_piece(ids.tolist()), spans)) == [
        ("▁fine", "ﬁne"),
        ("▁OK", "   ＯＫ"),
    ]


def test_report_matches_sentencepiece_on_full_texts(spark, corpus):
    _, reference = make_encoders("as shipped")

    def make_expected_row(doc_id, text):
        ids = reference.encode(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(reference.decode(ids).encode()).hexdigest(),
            "covered_bytes": len(text.encode()),
        }

    rows = [
        make_expected_row(row["doc_id"], row["text"] or "")
        for row in corpus["documents"]
    ]
    assert_same_rows(sentence_piece_round_trip(spark, corpus.folder), rows)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    model_path = vocabulary_path(PIECE_MODEL)
    rows = [(None, None, "x", 1), *[(1, "a é", "y", 2)] * 2]
    docs = make_df(spark, DOCUMENT_SCHEMA | {"ids": "string", "decoded": "int"}, rows)
    round_trip_df = decode_pieces(encode_pieces(docs, model_path), model_path)
    actual = collect_tuples(round_trip_df, "doc_id", "starts", "ends", "decoded")
    assert actual == [(None, [], [], ""), *[(1, [0, 1], [1, 4], "a é")] * 2]
    assert decode_pieces(encode_pieces(docs.limit(0), model_path), model_path).isEmpty()


def test_invalid_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([264],), ([264, None],), ([-1],), ([32000],)], "ids array<int>"
    )
    decoded = collect_tuples(
        decode_pieces(ids_df, vocabulary_path(PIECE_MODEL)), "decoded"
    )
    assert decoded == [("",), ("a",), (None,), (None,), (None,)]
