"""Parse feed responses: one RSS or Atom document per run and feed."""

import sys
from collections.abc import Callable
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.schemas import FEED_ENTRY, to_ddl
from tickertone.sources.responses import (
    SUCCESS_CONDITION,
    build_failure_reason_sql,
    deduplicate_responses,
)

# The XML helpers below run on executors. Pickle them by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_NAMES = {"rss": "item", "feed": "entry"}
"""Maps a document's root tag to its entry tag."""


def parse_feed_documents(payloads: DataFrame) -> DataFrame:
    """Return one response per run and feed, with its parsed ``entries`` and failure ``reason``, if any."""
    entries = parse_entries(
        F.when(F.expr(SUCCESS_CONDITION), F.col("body")), _parse_well_formed_feed
    )
    parsed_df = deduplicate_responses(payloads, ["run_id", "feed"]).withColumn(
        "entries", entries
    )
    return parsed_df.withColumn("reason", F.expr(build_failure_reason_sql("entries")))


def explode_feed_entries(documents: DataFrame) -> DataFrame:
    """Explode :func:`parse_feed_documents` output into one raw row per entry, numbered from 1 per document."""
    exploded_df = documents.selectExpr(
        "run_id", "feed", "posexplode(entries) AS (place, entry)"
    )
    return exploded_df.selectExpr("run_id", "feed", "place + 1 AS entry_no", "entry.*")


def parse_entries(
    document: Column, parser: Callable[[str], list[dict] | None]
) -> Column:
    """Apply ``parser`` to each document and return an array of entry structs."""
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in FEED_ENTRY]))

    @F.arrow_udf(f"array<struct<{to_ddl(FEED_ENTRY)}>>")
    def parse_feed_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                parser(document.as_py()) if document.is_valid else None
                for document in documents
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would parse every document twice.
    return parse_feed_xml.asNondeterministic()(document)


def extract_entry_fields(root_tag: str, entry: Element) -> dict:
    """Extract raw field values from the direct children of an RSS item or Atom entry."""

    def get_child_text(tag: str) -> str | None:
        child = entry.find(tag)
        return None if child is None else _strip_or_none("".join(child.itertext()))

    if root_tag == "rss":
        tag_by_field = {
            "title": "title",
            "link": "link",
            "summary": "description",
            "published": "pubDate",
        }
        return {field: get_child_text(tag) for field, tag in tag_by_field.items()}
    links = (
        link
        for link in entry.findall("link")
        if link.get("rel", "alternate") == "alternate"
    )
    page_link = next((_strip_or_none(link.get("href", "")) for link in links), None)
    return {"link": page_link} | {
        field: get_child_text(field)
        for field in ("title", "summary", "published", "updated")
    }


def _parse_well_formed_feed(document: str) -> list[dict] | None:
    """Return the document's entries, or None if it is not well-formed RSS or Atom.

    Python's XML parser is used because it checks the whole document and, unlike ``from_xml``, exposes the root tag.
    """
    try:
        root = _parse_xml_tree(document)
    except expat.ExpatError:
        return None
    if root.tag not in ENTRY_NAMES:
        return None
    parents = root.findall("channel") if root.tag == "rss" else [root]
    return [
        extract_entry_fields(root.tag, entry)
        for parent in parents
        for entry in parent.findall(ENTRY_NAMES[root.tag])
    ]


def _parse_xml_tree(document: str) -> Element:
    """Parse XML into a tree. Tags with no prefix or the root's prefix use their local name; others stay qualified."""
    parser, builder, root_prefix = (
        expat.ParserCreate(namespace_separator="\x01"),
        TreeBuilder(),
        None,
    )

    def handle_start_element(name: str, attributes: dict) -> None:
        nonlocal root_prefix
        local_name, *prefix = name.split("\x01")[1:] or [name]
        root_prefix = prefix if root_prefix is None else root_prefix
        builder.start(local_name if prefix in ([], root_prefix) else name, attributes)

    parser.namespace_prefixes = parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (handle_start_element, builder.end, builder.data)
    # Returning False rejects documents that reference external entities.
    parser.ExternalEntityRefHandler = lambda *_: False
    parser.Parse(document, True)
    return builder.close()


def _strip_or_none(value: str) -> str | None:
    return value.strip(" \t\r\n") or None
