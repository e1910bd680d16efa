"""Compare the text queries with a pure-Python reference implementation over full tables."""

from collections import defaultdict
from datetime import datetime
from statistics import fmean

from tests import brute_force as brute
from tests.brute_force import select_fields
from tests.support import assert_same_rows
from tickertone.queries import text


def expected_tagged_articles(tables):
    coins = brute.get_searchable_coins(tables["raw_markets"])
    return [
        row
        for article in brute.articles(tables["news_entries"])
        for row in brute.tag_article(article, coins)
    ]


def expected_search_hits(tables):
    coins = brute.get_searchable_coins(tables["raw_markets"])
    return brute.search_hits(
        tables["forum_posts"], coins, text.SEARCHED_BOARD.lower(), text.SEARCHED_UNTIL
    )


def test_clean_text(spark, tables):
    expected = [
        {
            "entry_id": entry["entry_id"],
            "title": brute.strip_html(entry["title"]),
            "summary": brute.strip_html(entry["summary"]),
        }
        for entry in tables["news_entries"]
    ]
    assert_same_rows(text.clean_text(spark, tables.folder), expected)


def test_published_time(spark, tables):
    expected = [
        select_fields(entry, ["entry_id"]) | brute.resolve_publication_time(entry)
        for entry in tables["news_entries"]
    ]
    assert_same_rows(text.published_time(spark, tables.folder), expected)


def test_article_records(spark, tables):
    columns = [
        "entry_id",
        "article_id",
        "feed",
        "title",
        "summary",
        "link",
        "published_at",
    ]
    expected = [
        select_fields(article, columns)
        for article in brute.articles(tables["news_entries"])
    ]
    assert_same_rows(text.article_records(spark, tables.folder), expected)


def test_coin_tagging(spark, tables):
    expected = [
        select_fields(row, ["entry_id", "article_id", "coin_id"])
        for row in expected_tagged_articles(tables)
    ]
    assert_same_rows(text.coin_tagging(spark, tables.folder), expected)


def test_sentiment_score(spark, tables):
    score = brute.make_scorer(tables["sentiment_lexicon"])
    posts = tables["forum_posts"]
    expected = [
        {"post_id": post["id"], "title": post["title"]} | score(post["title"])
        for post in posts
    ]
    assert_same_rows(text.sentiment_score(spark, tables.folder), expected)


def test_post_search(spark, tables):
    assert_same_rows(
        text.post_search(spark, tables.folder), expected_search_hits(tables)
    )


def test_newest_posts_are_paginated(spark, odd_tables):
    hits_by_coin = defaultdict(list)
    for hit in sorted(
        expected_search_hits(odd_tables),
        key=lambda hit: (-hit["created_at"].timestamp(), hit["post_id"]),
    ):
        hits_by_coin[hit["coin_id"]].append(
            select_fields(hit, ["coin_id", "post_id", "created_at"])
        )
    expected = [
        hit | {"hit_no": index + 1, "page_no": index // 4 + 1}
        for hits in hits_by_coin.values()
        for index, hit in enumerate(hits[:12])
    ]
    assert_same_rows(text.newest_posts(spark, odd_tables.folder, page_size=4), expected)


def test_news_backfill(spark, odd_tables):
    score = brute.make_scorer(odd_tables["sentiment_lexicon"])
    earliest_by_key = {}
    daily_scores = defaultdict(list)
    for row in sorted(
        expected_tagged_articles(odd_tables),
        key=lambda row: (row["fetched_at"], row["entry_id"]),
    ):
        earliest_by_key.setdefault((row["article_id"], row["coin_id"]), row)
    for row in earliest_by_key.values():
        event_time = (
            datetime.fromisoformat(row["published_at"])
            if row["published_at"]
            else row["fetched_at"]
        )
        daily_scores[row["coin_id"], event_time.date()].append(
            score(brute.headline_and_summary(row))
        )
    expected = [
        {
            "coin_id": coin_id,
            "market_date": day,
            "news_articles": len(scores),
            "news_sentiment_avg": fmean(
                sentiment["sentiment_compound"] for sentiment in scores
            ),
            "news_positive": sum(
                sentiment["sentiment_label"] == "positive" for sentiment in scores
            ),
            "news_negative": sum(
                sentiment["sentiment_label"] == "negative" for sentiment in scores
            ),
        }
        for (coin_id, day), scores in daily_scores.items()
    ]
    assert_same_rows(text.news_backfill(spark, odd_tables.folder), expected)


def test_news_rescore(spark, odd_tables):
    score = brute.make_scorer(odd_tables["sentiment_lexicon"])
    expected = []
    for article in odd_tables.stated("silver_news_articles"):
        compound, label = score(brute.headline_and_summary(article)).values()
        old = {
            "old_compound": article["sentiment_compound"],
            "old_label": article["sentiment_label"],
        }
        new = {
            "new_compound": compound,
            "new_label": label,
            "label_changed": label != old["old_label"],
        }
        expected.append(select_fields(article, ["article_id", "coin_id"]) | old | new)
    assert_same_rows(text.news_rescore(spark, odd_tables.folder), expected)
