"""Tests for parsing well-formed feeds and recovering entries from malformed ones. All test data is synthetic."""

from tests import brute_force as brute
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples
from tickertone.queries.extraction import broken_feed_recovery
from tickertone.schemas import FEED_RESPONSE
from tickertone.sources.broken_feeds import recover_entries
from tickertone.sources.feeds import parse_feed_documents, explode_feed_entries

RSS_ITEM = "<item><title>First</title><link>https://news.example/1</link></item>"


def documents(spark, **bodies):
    return parse_feed_documents(
        make_df(
            spark,
            FEED_RESPONSE,
            [("run", feed, 200, body) for feed, body in bodies.items()],
        )
    )


def test_parses_only_well_formed_feeds(spark):
    parsed = documents(
        spark,
        declared='<?xml version="1.0" encoding="ISO-8859-1"?><feed><entry><title>É</title></entry></feed>',
        namespaced=f'<rss xmlns="urn:made-up"><channel>{RSS_ITEM}<item/></channel></rss>',
        other_root=f"<html><channel>{RSS_ITEM}</channel></html>",
        trailing=f"<rss><channel>{RSS_ITEM}</channel></rss><rss/>",
        external='<!DOCTYPE rss [<!ENTITY x SYSTEM "file:///made/up">]><rss><channel><item>&x;</item></channel></rss>',
    )
    entries = sorted(
        collect_tuples(explode_feed_entries(parsed), "feed", "entry_no", "title")
    )
    assert entries == [
        ("declared", 1, "É"),
        ("namespaced", 1, "First"),
        ("namespaced", 2, None),
    ]


def test_supports_default_namespace_at_any_level(spark):
    parsed = documents(
        spark,
        channel=f'<rss><channel xmlns="urn:made-up">{RSS_ITEM}</channel></rss>',
        entry='<feed xmlns:m="urn:m"><entry xmlns="urn:made-up"><m:title>No</m:title><title>Yes</title></entry></feed>',
        prefixed='<a:feed xmlns:a="urn:made-up"><a:entry><a:title>Own</a:title></a:entry></a:feed>',
    )
    titles = dict(collect_tuples(explode_feed_entries(parsed), "feed", "title"))
    assert titles == {"channel": "First", "entry": "Yes", "prefixed": "Own"}


def test_recovery_limits_data_loss_to_malformed_element(spark):
    parsed = documents(
        spark,
        hopeless=f"<rss><channel><item><title <<link></item>{RSS_ITEM}</channel></rss>",
        illegal=f"<rss><channel><item><title>A&#11;B&#{'9' * 5000};&#x43;</title></item>{RSS_ITEM}</channel></rss>",
        nested="<feed>&<entry><source><title>Outlet</title></source><title>Real</title></entry>"
        "<entry><link href='x'/><source><title>Outlet</title>",
        quoted="<rss>&<item><!-- <title>No</title> --><br><title><![CDATA[</item>]]></title></item>",
        unquoted="<feed><entry><title>T</title><link href=https://news.example/2 /></entry></feed>",
    )
    assert sorted(
        collect_tuples(recover_entries(parsed), "feed", "entry_no", "title", "link")
    ) == [
        ("hopeless", 1, None, None),
        ("hopeless", 2, "First", "https://news.example/1"),
        ("illegal", 1, "ABC", None),
        ("illegal", 2, "First", "https://news.example/1"),
        ("nested", 1, "Real", None),
        ("nested", 2, None, "x"),
        ("quoted", 1, "</item>", None),
        ("unquoted", 1, "T", "https://news.example/2"),
    ]


def test_recovery_keeps_complete_values_and_drops_truncated_values(spark):
    parsed = documents(
        spark,
        sound=f"<rss><channel>{RSS_ITEM}</channel></rss>",
        cut=f"<rss><channel>{RSS_ITEM}<item><title>Second</title><link>https://news.exa",
        cut_early=f"<rss><channel>{RSS_ITEM}<item></item><item><title><![CDATA[Sec",
        stray="<rss><channel><item><title>R&D < 5 &amp;&nbsp;\x01<![CDATA[&amp;]]></title><link>?a=1&b=2</link></item>",
        atom='<feed><title>A & B</title><entry><link rel="self" href="x"/><link m:x="1" href="?a&b"/></entry></feed>',
        page="<html><item><title>Please sign in</title></item>",
    )
    assert sorted(
        collect_tuples(recover_entries(parsed), "feed", "entry_no", "title", "link")
    ) == [
        ("atom", 1, None, "?a&b"),
        ("cut", 1, "First", "https://news.example/1"),
        ("cut", 2, "Second", None),
        ("cut_early", 1, "First", "https://news.example/1"),
        ("cut_early", 2, None, None),
        ("stray", 1, "R&D < 5 &&nbsp; &amp;", "?a=1&b=2"),
    ]


def test_recovers_all_entries_when_corruption_is_outside_entries(spark, tables):
    valid_payloads = [
        row
        for row in tables["feed_payloads"]
        if brute.parse_feed_document(row["body"]) is not None
    ]
    malformed_payloads = [
        row | {"body": row["body"][:-3] + " & more"} for row in valid_payloads
    ]
    recovered = recover_entries(
        parse_feed_documents(make_df(spark, FEED_RESPONSE, malformed_payloads))
    )
    assert_same_rows(recovered, brute.feed_entries(valid_payloads))


def test_recovery_applies_only_to_feeds_rejected_by_strict_parser(spark, odd_tables):
    parsed_keys = {
        (entry["run_id"], entry["feed"])
        for entry in brute.feed_entries(odd_tables["feed_payloads"])
    }
    recovered_keys = {
        (entry["run_id"], entry["feed"])
        for entry in collect_dicts(broken_feed_recovery(spark, odd_tables.folder))
    }
    assert recovered_keys and recovered_keys.isdisjoint(parsed_keys)
