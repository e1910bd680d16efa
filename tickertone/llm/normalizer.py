"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

import re
from collections.abc import Iterator

import numpy as np

SPACE = ord(" ")
SPACE_MARK = "▁".encode()

# Field numbers and values in the protocol buffer of a SentencePiece model.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX_FIELD = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT, _FIXED_64, _BYTES, _FIXED_32 = 0, 1, 2, 5

ReplacementRules = dict[int, tuple[int, bytes]]
"""Maps the start offset of each rule match to its end offset and replacement bytes."""


def without_normalization(model: bytes) -> bytes:
    """Disable the model's character map and whitespace handling by appending protobuf fields that override them."""
    spec = [_CHARACTER_MAP << 3 | _BYTES, 0]
    for field_number in (_ADD_DUMMY_SPACE, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES):
        spec += [field_number << 3 | _VARINT, 0]
    return model + bytes([_NORMALIZER_SPEC << 3 | _BYTES, len(spec), *spec])


class CharacterMap:
    """A precompiled character map: a double-array trie from source sequences to offsets in a replacement table."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_a_rule = (units & 0x100) != 0
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def longest_matches(self, data: np.ndarray) -> ReplacementRules:
        """Return the longest matching rule at each offset that has a match.

        The trie is traversed from all offsets at once, one byte per step.
        """
        matches: ReplacementRules = {}
        if not len(self._labels):
            return matches
        starts = np.arange(len(data))
        nodes = np.full(len(data), self._offsets[0])
        length = 0
        while len(starts):
            next_bytes = data[starts + length]
            length += 1
            has_transition = self._labels[nodes ^ next_bytes] == next_bytes
            starts = starts[has_transition]
            units = (nodes ^ next_bytes)[has_transition]
            nodes = units ^ self._offsets[units]
            is_terminal = self._ends_a_rule[units]
            for start, value in zip(
                starts[is_terminal].tolist(), self._values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    start + length,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            in_bounds = starts + length < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return matches


class Normalizer:
    """Applies the normalisation configured in a SentencePiece model."""

    def __init__(self, model: bytes):
        specs: dict[int, dict] = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        symbols = []
        for field_number, value in _iter_protobuf_fields(model):
            if field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
            elif (
                field_number == _PIECES
                and (piece := dict(_iter_protobuf_fields(value))).get(_PIECE_TYPE)
                == _USER_DEFINED
            ):
                symbols.append(piece[_PIECE_TEXT])
        spec = specs[_NORMALIZER_SPEC]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        self._symbols = re.compile(b"(?=(%b))" % symbol_pattern) if symbols else None
        self._map = CharacterMap(spec.get(_CHARACTER_MAP, b""))
        self._adds_space = spec.get(_ADD_DUMMY_SPACE, True)
        self._adds_it_last = specs[_TRAINER_SPEC].get(_SPACE_AS_SUFFIX_FIELD, False)
        self._squeezes = spec.get(_REMOVE_EXTRA_SPACES, True)
        self._space = SPACE_MARK if spec.get(_ESCAPE_SPACES, True) else b" "

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the source offset of each byte, followed by an end offset.

        All bytes of a character or of a replacement map to the start offset of their source span.
        """
        rules, start = self._rules(source), 0
        while (
            self._squeezes
            and (rule := rules.get(start, (start + 1, source[start : start + 1])))[1]
            == b" "
        ):
            start = rule[0]
        if start == len(source):
            return b"", np.array([start])
        data, offsets = _apply_rules(source, rules)
        if self._squeezes:
            data, offsets = _collapse_spaces(data, offsets)
        if self._adds_space and not self._adds_it_last:
            data = np.append(np.uint8(SPACE), data)
            offsets = np.append(start, offsets)

        text = data.tobytes().replace(b" ", self._space)
        offsets = np.append(
            np.repeat(offsets, 1 + (data == SPACE) * (len(self._space) - 1)),
            len(source),
        )
        end = len(text)
        while self._squeezes and text.endswith(self._space, 0, end):
            end -= len(self._space)
        if self._adds_space and self._adds_it_last:
            return text[:end] + self._space, np.append(
                offsets[: end + 1], [offsets[end]] * len(self._space)
            )
        return text[:end], offsets[: end + 1]

    def _rules(self, source: bytes) -> ReplacementRules:
        """Return the rule to apply at each offset. User-defined symbols are left unchanged."""
        rules = self._map.longest_matches(np.frombuffer(source, np.uint8))
        if self._symbols:
            rules |= {
                match.start(): (match.end(1), match[1])
                for match in self._symbols.finditer(source)
            }
        return rules


def _apply_rules(
    source: bytes, rules: ReplacementRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply rules from left to right, skipping overlaps. Return the output bytes and their source offsets."""
    offsets = np.arange(len(source))
    if not source.isascii():
        offsets = np.maximum.accumulate(
            offsets * ((np.frombuffer(source, np.uint8) & 0xC0) != 0x80)
        )
    parts, offset_parts, position = [], [], 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= position:
            parts += [source[position:start], replacement]
            offset_parts += [offsets[position:start], np.full(len(replacement), start)]
            position = end
    return np.frombuffer(
        b"".join([*parts, source[position:]]), np.uint8
    ), np.concatenate([*offset_parts, offsets[position:]])


def _collapse_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading and repeated spaces, except those that follow a non-space character in the same replacement."""
    is_space = data == SPACE
    is_repeated = is_space & np.concatenate([[True], is_space])[:-1]
    keep_mask = ~is_repeated | (
        np.maximum.accumulate(np.where(is_space, -1, offsets)) == offsets
    )
    return data[keep_mask], offsets[keep_mask]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = {_FIXED_32: 4, _FIXED_64: 8}.get(tag & 7)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
