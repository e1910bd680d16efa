"""Plain byte-level BPE tokenization for the jobs that write token ids or balance token counts."""

import base64
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from tickertone.llm.batches import (
    UNICODE_SPACES,
    with_arrow_columns,
    to_int_list_array,
    to_valid_text,
)
from tickertone.llm.storage import broadcast_vocabulary

SPLIT_PATTERN = r"""(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+\z)|\s+(?!\S)|\s"""
"""Pre-tokenization pattern applied before byte-level BPE merges. The first group is matched without backtracking."""

# Split long texts at long whitespace runs to avoid a regex backtracking overflow. No token crosses this split point.
_LONG_WHITESPACE_SPLIT_PATTERN = re.compile(
    f"(?=[{UNICODE_SPACES}][^{UNICODE_SPACES}])(?<=[{UNICODE_SPACES}]{{64}})"
)
_LONG_TEXT_THRESHOLD = 200_000


def with_token_ids(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add token ``ids`` using a tiktoken rank file. Null text is treated as empty, and there are no special tokens."""
    ranks_broadcast = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def make_batch_encoder():
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_broadcast.value.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str) -> np.ndarray:
            chunks = (
                _LONG_WHITESPACE_SPLIT_PATTERN.split(text)
                if len(text) > _LONG_TEXT_THRESHOLD
                else [text]
            )
            return np.concatenate([encoding.encode_to_numpy(chunk) for chunk in chunks])

        return lambda texts: [
            to_int_list_array([encode(text) for text in texts.to_pylist()])
        ]

    return with_arrow_columns(
        docs, [to_valid_text(text_column)], make_batch_encoder, {"ids": "array<int>"}
    )
