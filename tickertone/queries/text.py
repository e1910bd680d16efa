"""Queries that clean, parse, score, tag and search archived feed entries and forum posts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.sentiment import with_sentiment
from tickertone.plans import articles, gold, posts
from tickertone.queries.workspace import FORUM_SITE, Workspace
from tickertone.schemas import POST_RECORD
from tickertone.sources.dataset import read_input
from tickertone.sources.listings import DEFAULT_MAX_PAGES

SEARCHED_BOARD = "CoinCommons"
SEARCHED_UNTIL = datetime(2026, 1, 12, tzinfo=UTC)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each archived entry's title and summary to single-line plain text."""
    return articles.clean_entries(read_input(spark, data_dir, "news_entries")).select(
        "entry_id", "title", "summary"
    )


def published_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived entry's publication time in UTC and the field it was parsed from."""
    entries_df = articles.with_published_time(
        read_input(spark, data_dir, "news_entries")
    )
    return entries_df.select("entry_id", "published_at", "taken_from")


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid archived entries to article records with a stable content-based ID."""
    records_df = articles.build_article_records(
        read_input(spark, data_dir, "news_entries")
    )
    return records_df.selectExpr(
        "entry_id", "article_id", "feed", "title", "summary", "link", "published_at"
    )


def coin_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each archived article with the coins it mentions, matching against all historical names and tickers."""
    tagged_df = articles.tag_articles(
        article_records(spark, data_dir), read_input(spark, data_dir, "raw_markets")
    )
    return tagged_df.select("entry_id", "article_id", "coin_id")


def news_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scored and tagged articles from the full archive, then write and return daily metrics per coin."""
    workspace = Workspace(spark, data_dir)
    articles_df = articles.backfill_articles(
        workspace.read("news_entries"), workspace.bronze("markets"), workspace.lexicon
    )
    stored_df = workspace.warehouse.store("backfilled_articles", articles_df)
    return workspace.warehouse.store(
        "backfilled_daily_news", gold.daily_news(stored_df, with_untagged=True)
    )


def news_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the news history with the current lexicon and write both the old and new values."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(
        "rescored_articles",
        articles.rescore_articles(workspace.articles, workspace.lexicon),
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment score and label for each archived post's title."""
    workspace = Workspace(spark, data_dir)
    return with_sentiment(
        workspace.read("forum_posts").selectExpr("id AS post_id", "title"),
        F.col("title"),
        workspace.lexicon,
    )


def post_records(
    spark: SparkSession, data_dir: str, site: str = FORUM_SITE
) -> DataFrame:
    """Convert archived posts to the landing format, with ISO timestamps and absolute URLs."""
    records_df = posts.post_records(read_input(spark, data_dir, "forum_posts"), site)
    return records_df.selectExpr(
        *(name for name in POST_RECORD if name in records_df.columns)
    )


def post_search(
    spark: SparkSession,
    data_dir: str,
    board: str = SEARCHED_BOARD,
    until: datetime = SEARCHED_UNTIL,
) -> DataFrame:
    """Search one week of a board's archived posts for each coin's name and ticker."""
    workspace = Workspace(spark, data_dir)
    return posts.search_posts(
        workspace.read("forum_posts"), workspace.bronze("markets"), board, until
    )


def newest_posts(
    spark: SparkSession,
    data_dir: str,
    page_size: int = posts.PAGE_SIZE,
    max_pages: int = DEFAULT_MAX_PAGES,
) -> DataFrame:
    """Paginate the latest :func:`post_search` results for each coin."""
    return posts.paginate_latest_hits(
        post_search(spark, data_dir), page_size, max_pages
    )
