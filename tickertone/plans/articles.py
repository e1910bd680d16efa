"""Transform raw feed entries into cleaned articles with sentiment scores and coin tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import html_to_text
from tickertone.functions.times import (
    format_iso_timestamp,
    parse_feed_date,
    parse_iso_timestamp,
)
from tickertone.operators.ranking import keep_first
from tickertone.operators.sentiment import Lexicon, with_sentiment
from tickertone.operators.tagging import NEWS_TICKERS, CoinIndex, with_mentions

SUMMARY_LENGTH = 2_000
"""Maximum length of an article summary, in Unicode code points."""


def sentiment_text() -> Column:
    """Concatenate the title and summary as two sentences for sentiment scoring."""
    return F.expr("concat_ws('. ', coalesce(title, ''), nullif(summary, ''))")


def tagging_text() -> Column:
    """Concatenate the title and summary for coin tagging."""
    return F.expr("concat(title, ' ', summary)")


def clean_entries(entries: DataFrame) -> DataFrame:
    """Convert the HTML in ``title`` and ``summary`` to plain text."""
    return entries.withColumns(
        {name: html_to_text(F.col(name)) for name in ("title", "summary")}
    )


def with_published_time(entries: DataFrame) -> DataFrame:
    """Add ``published_at`` as a UTC string from ``published``, falling back to ``updated``.

    ``taken_from`` records the source column.
    """
    return (
        entries.withColumns(
            {
                f"_{name}": parse_feed_date(F.col(name))
                for name in ("published", "updated")
            }
        )
        .withColumn(
            "published_at", format_iso_timestamp(F.coalesce("_published", "_updated"))
        )
        .withColumn(
            "taken_from",
            F.expr("nvl2(_published, 'published', nvl2(_updated, 'updated', NULL))"),
        )
        .drop("_published", "_updated")
    )


def build_article_records(
    entries: DataFrame, summary_length: int = SUMMARY_LENGTH
) -> DataFrame:
    """Clean entries, drop those without a title or link, and add the publication time and ``article_id``.

    The ID is a hash of the link and title only, so it is stable across runs and feeds.
    """
    valid_entries = clean_entries(entries.filter("link != ''")).filter("title != ''")
    return with_published_time(valid_entries).withColumns(
        {
            "summary": F.expr(f"left(summary, {summary_length})"),
            "article_id": F.expr("sha1(concat(link, '|', title))"),
        }
    )


def explode_coin_mentions(mentions: DataFrame) -> DataFrame:
    """Return one row per article and mentioned coin. Articles with no mentions get one row with a null ``coin_id``."""
    return mentions.withColumn("coin_id", F.explode_outer("coin_ids")).drop("coin_ids")


def tag_articles(articles: DataFrame, coins: DataFrame) -> DataFrame:
    """Tag articles by matching every name and ticker in a table of ``coin_id``, ``name`` and ``symbol``.

    Returns one row per article and coin, as in :func:`explode_coin_mentions`.
    """
    return explode_coin_mentions(
        with_mentions(articles, tagging_text(), CoinIndex(coins, NEWS_TICKERS))
    )


def backfill_articles(
    archive: DataFrame, coins: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Score, tag and deduplicate archived feed entries, keeping the earliest fetch per article and coin."""
    scored_df = with_sentiment(
        build_article_records(archive), sentiment_text(), lexicon
    )
    tagged_df = tag_articles(
        scored_df.drop("published", "updated", "taken_from"), coins
    )
    deduplicated_df = keep_first(
        tagged_df, ["article_id", "coin_id"], [F.asc("fetched_at"), F.asc("entry_id")]
    )
    return deduplicated_df.withColumn(
        "event_at", F.coalesce(parse_iso_timestamp(F.col("published_at")), "fetched_at")
    )


def rescore_articles(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rescore silver articles with the given lexicon and return both the stored and the new sentiment."""
    baseline_df = articles.withColumnsRenamed(
        {"sentiment_compound": "old_compound", "sentiment_label": "old_label"}
    )
    return with_sentiment(baseline_df, sentiment_text(), lexicon).selectExpr(
        "article_id",
        "coin_id",
        "old_compound",
        "old_label",
        "sentiment_compound AS new_compound",
        "sentiment_label AS new_label",
        "NOT old_label <=> sentiment_label AS label_changed",
    )
