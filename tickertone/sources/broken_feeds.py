"""Recover entries from truncated or malformed feed documents.

A single unescaped ampersand makes an XML parser reject the whole document. This module only tokenizes the document
into tags and text and parses each entry independently, so an error affects only the element that contains it.
"""

import re
import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, SubElement

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import broadcast_if_small
from tickertone.sources.feeds import (
    ENTRY_NAMES,
    parse_entries,
    extract_entry_fields,
    parse_feed_documents,
    explode_feed_entries,
)

# The helpers below run on executors. Pickle them by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An unclosed CDATA section or comment is treated as plain text and never extends into the next one of its kind.
_TOKEN_PATTERN = re.compile(
    r"<!\[CDATA\[(?P<literal>(?:(?!<!\[CDATA\[).)*?)\]\]>|<!--(?:(?!<!--).)*?-->|<\?[^<>]*>"
    r"""|<(?P<closes>/?)(?P<name>[^\W\d][\w.:-]*+)(?P<rest>(?:"[^<"]*"|'[^<']*'|[^<>])*+)>"""
    r"|(?P<text>[^<]+|<)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""\s([\w.:-]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_REFERENCE_PATTERN = re.compile(
    r"&(?:(amp|lt|gt|quot|apos)|#([0-9]+)|#x([0-9a-fA-F]+));"
)
_ILLEGAL_CHARACTER_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]"
)

# Predefined XML entities.
_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


def recover_entries(documents: DataFrame) -> DataFrame:
    """Recover entries from unreadable ``parse_feed_documents`` rows, using the ``explode_feed_entries`` schema."""
    return extract_entries_with_recovery(documents.filter("reason = 'unreadable'"))


def extract_entries_with_recovery(documents: DataFrame) -> DataFrame:
    """Return the entries of well-formed documents plus those recovered from malformed ones."""
    recovered_entries = parse_entries(
        F.when(F.expr("reason = 'unreadable'"), F.col("body")), _parse_malformed_feed
    )
    return explode_feed_entries(
        documents.withColumn("entries", F.coalesce("entries", recovered_entries))
    )


def with_recovered_flag(articles: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add a ``recovered`` column that flags landed articles whose source response is malformed."""
    malformed_df = parse_feed_documents(payloads).filter("reason = 'unreadable'")
    flags_df = broadcast_if_small(
        malformed_df.selectExpr("run_id AS _run_id", "feed", "true AS recovered")
    )
    joined_df = articles.join(flags_df, ["_run_id", "feed"], "left")
    return joined_df.select(
        *articles.columns, F.isnotnull("recovered").alias("recovered")
    )


def _parse_malformed_feed(document: str) -> list[dict] | None:
    tokens = list(_TOKEN_PATTERN.finditer(re.sub(r"\r\n?", "\n", document)))
    root_tag = next(
        (token["name"] for token in tokens if token["name"] in ENTRY_NAMES), None
    )
    return root_tag and [
        extract_entry_fields(root_tag, entry)
        for entry in _entries(tokens, ENTRY_NAMES[root_tag])
    ]


def _entries(tokens: list[re.Match], entry_tag: str) -> Iterator[Element]:
    """Yield entry elements, each ending at its closing tag, the next entry or the end of the document.

    An entry that is truncated before its first complete child element is skipped.
    """
    boundaries = [
        index for index, token in enumerate(tokens) if token["name"] == entry_tag
    ]
    for start, end in zip(boundaries, [*boundaries[1:], len(tokens)]):
        if tokens[start]["rest"].endswith("/"):
            yield Element(entry_tag)
        elif not tokens[start]["closes"]:
            is_closed = end < len(tokens) and bool(tokens[end]["closes"])
            entry = _append_complete_children(
                Element(entry_tag), tokens[start + 1 : end], is_closed
            )
            if is_closed or len(entry):
                yield entry


def _append_complete_children(
    entry: Element, tokens: list[re.Match], is_closed: bool
) -> Element:
    """Append the complete direct children to ``entry``. Truncated values are never included."""
    end_by_start, next_end_by_tag = {}, {}
    for index, token in reversed(list(enumerate(tokens))):
        if token["closes"]:
            next_end_by_tag[token["name"]] = index
        elif token["name"]:
            end_by_start[index] = (
                index
                if token["rest"].endswith("/")
                else next_end_by_tag.get(token["name"])
            )
    last_end = 0
    for start, end in sorted(end_by_start.items()):
        if start >= last_end and end is not None:
            attrs = _ATTRIBUTE_PATTERN.findall(tokens[start]["rest"].removesuffix("/"))
            child = SubElement(
                entry,
                tokens[start]["name"],
                {key: _decode_xml_references("".join(value)) for key, *value in attrs},
            )
            text = "".join(
                token["literal"] or _decode_xml_references(token["text"] or "")
                for token in tokens[start:end]
            )
            child.text, last_end = _ILLEGAL_CHARACTER_PATTERN.sub(" ", text), end
        elif start >= last_end and not is_closed:
            break
    return entry


def _decode_xml_references(text: str) -> str:
    """Decode predefined and numeric XML references, dropping those to illegal characters. Any other ``&`` is kept."""

    def decode_reference(reference: re.Match) -> str:
        entity, decimal, hexadecimal = reference.groups()
        if entity:
            return _ENTITIES[entity]
        digits = (decimal or hexadecimal).lstrip("0")
        code_point = int(digits, 10 if decimal else 16) if 0 < len(digits) < 8 else 0
        return (
            _ILLEGAL_CHARACTER_PATTERN.sub("", chr(code_point))
            if code_point <= sys.maxunicode
            else ""
        )

    return _REFERENCE_PATTERN.sub(decode_reference, text)
