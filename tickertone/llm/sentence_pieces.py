"""SentencePiece encoding and decoding, with each encoded piece aligned to byte offsets in the original text.

A model segments normalised text, in which characters have been folded, expanded or dropped. Normalisation is
therefore done here, recording the source offset of each byte, and the library only segments the result. Piece
boundaries are then mapped back through that alignment, so labels on source spans can be transferred to tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickertone.llm.batches import (
    with_arrow_columns,
    to_int_list_array,
    lengths_to_offsets,
    to_valid_text,
)
from tickertone.llm.normalizer import Normalizer, without_normalization
from tickertone.llm.storage import broadcast_vocabulary

ENCODED_SCHEMA = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>"}


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add the piece ``ids`` of each full text to ``docs``, with their ``starts`` and ``ends`` as UTF-8 byte offsets.

    No BOS or EOS id is added. Spans are zero-based, end-exclusive and contiguous. When one source character
    produces several pieces, the last piece gets its span and the others get an empty span.

    Rows are encoded independently. Null or empty text produces no pieces. Other columns pass through unless their
    names collide with the three output columns.
    """
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    return with_arrow_columns(
        docs,
        [to_valid_text(text_column)],
        lambda: SpanEncoder(model.value).encode_all,
        ENCODED_SCHEMA,
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode each list of ids into a ``decoded`` column, replacing any existing column of that name.

    A null or empty list decodes to an empty string. A list with a null or out-of-vocabulary id decodes to null.
    """
    model = broadcast_vocabulary(encoded.sparkSession, model_path)

    def make_batch_decoder():
        processor = SentencePieceProcessor(model_proto=model.value)

        def decode(ids: pa.Array | None) -> str | None:
            if not ids:
                return ""
            ids = (ids.fill_null(-1) if ids.null_count else ids).to_numpy()
            in_vocabulary = 0 <= ids.min() and ids.max() < len(processor)
            return processor.decode(ids.tolist()) if in_vocabulary else None

        return lambda id_lists: [
            pa.array([decode(ids.values) for ids in id_lists], pa.string())
        ]

    return with_arrow_columns(
        encoded, [F.col(ids_column)], make_batch_decoder, {"decoded": "string"}
    )


class SpanEncoder:
    """Encodes texts to piece ids and source byte offsets."""

    def __init__(self, model_proto: bytes):
        self._normalize = Normalizer(model_proto)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=without_normalization(model_proto)
        )
        ids = list(range(len(segmenter)))
        self._lengths = np.where(
            segmenter.is_byte(ids),
            1,
            [len(piece.encode()) for piece in segmenter.id_to_piece(ids)],
        )

    def encode_all(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = zip(*map(self.encode, texts.cast(pa.large_binary()).to_pylist()))
        return [
            to_int_list_array(ids),
            to_int_list_array([row[:-1] for row in offsets]),
            to_int_list_array([row[1:] for row in offsets]),
        ]

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids and the source byte offsets of their ``len(ids) + 1`` boundaries."""
        normalized, source_offsets = self._normalize(source)
        ids = self._segmenter.encode_as_numpy(normalized)
        lengths = self._lengths[ids]
        if self._segmenter.unk_id() in ids:
            # The byte length of an unknown piece can't be looked up from its id.
            lengths = [
                len(piece.encode())
                for piece in self._segmenter.encode_as_pieces(normalized.decode())
            ]
        return ids, source_offsets[lengths_to_offsets(lengths)]
