"""Exact byte-level BPE token counts for every prefix of a text, computed in a single pass.

Dropping the last token of an encoding leaves the encoding of the text before it. So it is enough to find the last
token of each prefix: the count of a prefix is one more than the count of the prefix where that token starts. Once
the counts are stored, truncation and token budget queries are lookups that need no re-tokenization.
"""

import json
import re
from array import array
from functools import lru_cache
from itertools import accumulate, permutations
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickertone.llm.batches import (
    UNICODE_SPACES,
    with_arrow_columns,
    to_int_list_array,
    lengths_to_offsets,
    to_valid_text,
)
from tickertone.llm.storage import broadcast_vocabulary

MAX_CACHE_ENTRIES = 2**19

# No token spans a word and the whitespace after it, so these chunks can be counted independently.
_CHUNK_PATTERN = re.compile(
    f"[{UNICODE_SPACES}]*+[^{UNICODE_SPACES}]+|[{UNICODE_SPACES}]+"
)

# ASCII version of the byte-level pre-tokenizer regex. Other characters are first mapped to an ASCII placeholder.
_PRETOKENIZE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, an array whose element ``n`` is the token count of the first ``n`` characters alone.

    ``tokenizer_path`` is the JSON file of a plain byte-level BPE tokenizer; any other kind raises ``ValueError``. No
    special tokens are added, and any that appear in a text count as one token each. Rows are counted independently. A
    null text is treated as empty and gives ``[0]``. Other columns pass through, unless named ``prefix_tokens``.
    """
    tokenizer = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    PrefixCounter(tokenizer.value)
    fields = {"prefix_tokens": "array<int>"}
    return with_arrow_columns(
        docs,
        [to_valid_text(text_column)],
        lambda: PrefixCounter(tokenizer.value).count_all,
        fields,
    )


def token_count(
    prefix_tokens: Column, characters: Column | int | None = None
) -> Column:
    """Return the token count of the whole text, or of its first ``characters`` characters."""
    text_length = F.size(prefix_tokens) - 1
    return prefix_tokens[
        F.greatest(F.least(F.lit(characters), text_length), F.lit(0))
    ].cast("bigint")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens; null for a null or negative budget.

    Appending a character can lower the count, so this isn't always the point at which the budget is first exceeded.
    """
    lengths_within_budget = F.transform(
        prefix_tokens, lambda count, length: F.when(count <= budget, length)
    )
    return F.when(
        token_count(prefix_tokens) <= budget, F.size(prefix_tokens) - 1
    ).otherwise(F.array_max(lengths_within_budget))


class PrefixCounter:
    """Computes prefix token counts for one tokenizer. Token ids cover the 256 bytes, then the merges in rank order."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        token_ids = {character: byte for byte, character in _byte_alphabet().items()}
        self._merges_before: list[dict[int, int]] = [{} for _ in range(256)]
        self._lengths = [1] * 256
        self._right_parts = [-1] * 256
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left + right in token_ids
                or left not in token_ids
                or right not in token_ids
            ):
                raise ValueError(
                    "every token must come from exactly one merge of earlier tokens"
                )
            token_ids[left + right] = self._merges_before[token_ids[right]][
                token_ids[left]
            ] = len(token_ids)
            self._merges_before.append({})
            self._lengths.append(len(left + right))
            self._right_parts.append(token_ids[right])
        special_patterns = [
            re.escape(token["content"]) for token in spec["added_tokens"]
        ]
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._stand_ins = _AsciiClassMap()
        self._steps = lru_cache(MAX_CACHE_ENTRIES)(self._chunk_steps)

    def count_all(self, texts: pa.Array) -> list[pa.Array]:
        return [to_int_list_array([self.count(text) for text in texts.to_pylist()])]

    def count(self, text: str) -> np.ndarray:
        """Return the token counts of all ``len(text) + 1`` prefixes."""
        parts, start, base_count = [], 0, 0
        for match in self._special.finditer(text):
            # A prefix that ends inside a special token treats the partial token as ordinary text.
            parts.append(
                base_count + self._count_ordinary(text[start : match.end() - 1])
            )
            start, base_count = match.end(), parts[-1][match.start() - start] + 1
        return np.concatenate([*parts, base_count + self._count_ordinary(text[start:])])

    def _count_ordinary(self, text: str) -> np.ndarray:
        return lengths_to_offsets(
            np.frombuffer(
                b"".join(map(self._steps, _CHUNK_PATTERN.findall(text))), np.int16
            )
        )

    def _chunk_steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character of a chunk, packed as 16-bit integers."""
        ascii_chunk = chunk if chunk.isascii() else chunk.translate(self._stand_ins)
        counts, start = [0], 0
        for piece in _PRETOKENIZE_PATTERN.findall(ascii_chunk):
            counts += self._piece_counts(chunk[start : start + len(piece)], counts[-1])
            start += len(piece)
            if piece in _LONG_CONTRACTIONS:
                # A truncated contraction splits into two pieces: an apostrophe and a letter.
                counts[-2] = counts[-3] + 1
        leading_spaces = len(ascii_chunk) - len(ascii_chunk.lstrip(" \t\n\v\f\r"))
        if 1 < leading_spaces < len(ascii_chunk):
            # The pre-tokenizer splits off the last space only when a word follows it.
            counts[leading_spaces] = self._piece_counts(chunk[:leading_spaces], 0)[-1]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each non-empty prefix of a pre-tokenized piece.

        Each new byte starts as a token and is repeatedly merged leftwards. Until then, the preceding text is encoded
        independently, so the candidate left neighbours are that text's last token and its successive right children.
        The token merges with the earliest candidate whose merge ranks before the one that consumes that candidate.
        """
        merges_by_right = self._merges_before
        lengths = self._lengths
        right_children = self._right_parts
        last_tokens = [-1]
        counts = [base_count]
        sentinel_rank = len(lengths)
        for end, merged_token in enumerate(piece.encode(), 1):
            token = -1
            while merged_token != token:
                token = merged_token
                merges = merges_by_right[merged_token]
                start = end - lengths[token]
                left_token = last_tokens[start]
                parent_rank = sentinel_rank
                while left_token >= 0:
                    if left_token in merges and merges[left_token] < parent_rank:
                        merged_token = merges[left_token]
                    left_token, parent_rank = right_children[left_token], left_token
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if piece.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(map(len, map(str.encode, piece)))]


class _AsciiClassMap(dict):
    """Maps a code point to an ASCII character of the same class, according to the tokenizer's own Unicode tables."""

    def __missing__(self, code_point: int) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        placeholders = (
            candidate
            for candidate in "a0\t"
            if len(pre_tokenize(candidate + chr(code_point))) == 1
        )
        return self.setdefault(
            code_point, chr(code_point) if code_point < 128 else next(placeholders, "!")
        )


def _byte_alphabet() -> dict[int, str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, and the rest to code points from U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {byte: chr(byte) for byte in visible_bytes} | {
        byte: chr(256 + index) for index, byte in enumerate(remapped_bytes)
    }


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_features = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            inner["content"] in outer["content"]
            for inner, outer in permutations(added_tokens, 2)
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_features)
    ):
        raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
