"""Text cleaning and normalization for whole-word matching."""

import html
import re
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BOUNDARY = "\x01"
"""Marker inserted at every word boundary by :func:`mark_word_boundaries`."""

# Anchored at the end of the previous tag to avoid rescanning the text for every unclosed "<".
_TEXT_AND_TAG_PATTERN = r"\G((?:[^<]++|<>)*+)<[^>]++>"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WHITESPACE_RUN_PATTERN = rf"(?! (?!{_WHITESPACE_PATTERN})){_WHITESPACE_PATTERN}+"  # Skips single plain spaces, which need no replacement.


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def html_to_text(markup: Column) -> Column:
    """Convert HTML to a single line of plain text. Null becomes an empty string.

    Tags are replaced with spaces before entities are decoded, so an escaped ``&lt;b&gt;`` is preserved as ``<b>``.
    Only values containing an ampersand are sent to Python, which provides the HTML5 entity table.
    """
    without_tags = F.regexp_replace(markup, _TEXT_AND_TAG_PATTERN, "$1 ")
    decoded = _decode_entities(F.when(markup.contains("&"), without_tags))
    return F.trim(
        F.regexp_replace(
            F.coalesce(decoded, without_tags, F.lit("")), _WHITESPACE_RUN_PATTERN, " "
        )
    )


def fold_case(text: Column) -> Column:
    """Lowercase each character independently for case-insensitive comparison.

    Plain lowercasing would expand a dotted capital I to two code points and use a different sigma at the end of a word.
    """
    return F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")
    )


def mark_word_boundaries(text: Column) -> Column:
    """Insert :data:`BOUNDARY` before and after each sequence of letters, digits and underscores."""
    sanitized = F.replace(text, F.lit(BOUNDARY), F.lit("\uffff"))
    return F.regexp_replace(sanitized, _WORD_PATTERN, f"{BOUNDARY}$0{BOUNDARY}")


def whole_word_pattern(phrase: Column) -> Column:
    """Build a substring that occurs in marked text if and only if ``phrase`` occurs between two word boundaries."""
    boundary = F.lit(BOUNDARY)
    return F.concat(boundary, F.btrim(mark_word_boundaries(phrase), boundary), boundary)


def _decode_entities(text: Column) -> Column:
    def shorten_numeric_entity(match: re.Match) -> str:
        """Return an equivalent character reference within Python's digit limit for integer conversion."""
        digits = match[1].lstrip("0")
        return f"&#0{digits if len(digits) < 8 else sys.maxunicode + 1}"

    def decode(value: str) -> str:
        return html.unescape(re.sub("&#([0-9]{8,})", shorten_numeric_entity, value))

    @F.arrow_udf(StringType())
    def decode_entities(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and decode(value) for value in values.to_pylist()], values.type
        )

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would decode every value twice.
    return decode_entities.asNondeterministic()(text)
