"""Explicit schemas for every table, in column order. Reads never use schema inference."""

from collections.abc import Iterable

Fields = dict[str, str]
"""Column names mapped to Spark SQL types."""

SOURCES = ("markets", "news", "posts")

# Records that extraction writes to the landing zone for each source.
MARKET_RECORD: Fields = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "market_cap_rank": "bigint",
    "current_price": "double",
    "market_cap": "double",
    "total_volume": "double",
    "high_24h": "double",
    "low_24h": "double",
    "price_change_percentage_24h": "double",
    "circulating_supply": "double",
    "last_updated": "string",
}
ARTICLE_RECORD: Fields = {
    "article_id": "string",
    "feed": "string",
    "title": "string",
    "summary": "string",
    "link": "string",
    "published_at": "string",
    "sentiment_compound": "double",
    "sentiment_label": "string",
    "coin_id": "string",
}
POST_RECORD: Fields = {
    "post_id": "string",
    "coin_id": "string",
    "subreddit": "string",
    "title": "string",
    "selftext": "string",
    "author": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "num_comments": "bigint",
    "created_utc": "string",
    "url": "string",
    "permalink": "string",
    "sentiment_compound": "double",
    "sentiment_label": "string",
}
RUN_METADATA: Fields = {"_run_id": "string", "_ingested_at": "string"}
FILE_LINEAGE: Fields = {"_source_file": "string", "_file_modified_at": "timestamp"}

RECORDS = {"markets": MARKET_RECORD, "news": ARTICLE_RECORD, "posts": POST_RECORD}
LANDED = {source: fields | RUN_METADATA for source, fields in RECORDS.items()}
BRONZE = {
    source: fields | FILE_LINEAGE | {"_loaded_at": "timestamp"}
    for source, fields in LANDED.items()
}
RECORD_ID = {"markets": "coin_id", "news": "article_id", "posts": "post_id"}

# Silver.
SNAPSHOT: Fields = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "market_cap_rank": "int",
    "price_usd": "double",
    "market_cap_usd": "double",
    "volume_24h_usd": "double",
    "high_24h_usd": "double",
    "low_24h_usd": "double",
    "price_change_pct_24h": "double",
    "circulating_supply": "double",
    "last_updated_at": "timestamp",
    "ingested_at": "timestamp",
    "run_id": "string",
}
ARTICLE: Fields = {
    "article_id": "string",
    "coin_id": "string",
    "feed": "string",
    "title": "string",
    "summary": "string",
    "link": "string",
    "published_at": "timestamp",
    "sentiment_compound": "double",
    "sentiment_label": "string",
    "ingested_at": "timestamp",
    "event_at": "timestamp",
}
POST: Fields = {
    "post_id": "string",
    "coin_id": "string",
    "subreddit": "string",
    "title": "string",
    "author": "string",
    "score": "int",
    "upvote_ratio": "double",
    "num_comments": "int",
    "created_at": "timestamp",
    "permalink": "string",
    "sentiment_compound": "double",
    "sentiment_label": "string",
    "ingested_at": "timestamp",
}

# Gold.
COIN: Fields = {
    "coin_id": "string",
    "symbol": "string",
    "name": "string",
    "market_cap_rank": "int",
    "latest_price_usd": "double",
    "latest_market_cap_usd": "double",
    "last_updated_at": "timestamp",
    "first_seen_at": "timestamp",
}
COIN_DAY_KEY: Fields = {"coin_id": "string", "market_date": "date"}
PRICE_MEASURES: Fields = {
    "close_price_usd": "double",
    "min_observed_price_usd": "double",
    "max_observed_price_usd": "double",
    "market_cap_usd": "double",
    "volume_24h_usd": "double",
    "price_snapshots": "bigint",
}
NEWS_MEASURES: Fields = {
    "news_articles": "bigint",
    "news_sentiment_avg": "double",
    "news_positive": "bigint",
    "news_negative": "bigint",
}
POST_MEASURES: Fields = {
    "reddit_posts": "bigint",
    "reddit_score": "bigint",
    "reddit_comments": "bigint",
    "reddit_sentiment_avg": "double",
}
COIN_DAY: Fields = (
    COIN_DAY_KEY
    | {
        "symbol": "string",
        "name": "string",
        "close_price_usd": "double",
        "price_change_pct_1d": "double",
    }
    | PRICE_MEASURES
    | NEWS_MEASURES
    | POST_MEASURES
)
FEED_DAY: Fields = {
    "news_date": "date",
    "feed": "string",
    "articles": "bigint",
    "sentiment_avg": "double",
    "positive_articles": "bigint",
    "neutral_articles": "bigint",
    "negative_articles": "bigint",
}

# Reports.
LINE_FAULT: Fields = {
    "file_path": "string",
    "line_no": "bigint",
    "field_name": "string",
    "fault": "string",
    "line_text": "string",
}
RUN_OUTCOME: Fields = {
    "run_id": "string",
    "source_name": "string",
    "outcome": "string",
    "records": "bigint",
    "landing_path": "string",
}
CHECK_RESULT: Fields = {
    "table_name": "string",
    "check_name": "string",
    "column_names": "string",
    "failures": "bigint",
}

# Inputs. The status is null if the request received no response.
RESPONSE: Fields = {"status": "int", "body": "string"}
MARKET_RESPONSE: Fields = {"run_id": "string"} | RESPONSE
FEED_RESPONSE: Fields = {"run_id": "string", "feed": "string"} | RESPONSE
LISTING_RESPONSE: Fields = {
    "run_id": "string",
    "coin_id": "string",
    "subreddit": "string",
    "page_no": "int",
} | RESPONSE
FEED_ENTRY: Fields = {
    "title": "string",
    "link": "string",
    "summary": "string",
    "published": "string",
    "updated": "string",
}
ARCHIVED_ENTRY: Fields = (
    {"entry_id": "bigint", "feed": "string"} | FEED_ENTRY | {"fetched_at": "timestamp"}
)
RAW_POST: Fields = {
    "id": "string",
    "title": "string",
    "selftext": "string",
    "author": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "num_comments": "bigint",
    "created_utc": "double",
    "url": "string",
    "permalink": "string",
}
ARCHIVED_POST: Fields = RAW_POST | {"subreddit": "string"}
LANDING_LINE: Fields = {
    "file_path": "string",
    "file_modified_at": "timestamp",
    "line_no": "bigint",
    "line_text": "string",
}
LABELLED_HEADLINE: Fields = {
    "headline_id": "bigint",
    "title": "string",
    "collected_at": "timestamp",
    "tone": "string",
}
LEXICON_ENTRY: Fields = {"token": "string", "valence": "double", "kind": "string"}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def select_sources(names: Iterable[str]) -> tuple[str, ...]:
    """Return the named sources in ``SOURCES`` order. Raise ``ValueError`` if none are given or a name is unknown."""
    requested = set(names)
    if not requested:
        raise ValueError("name at least one source")
    for name in sorted(requested):
        if name not in SOURCES:
            raise ValueError(
                f"{name!r} is not a source; choose from {', '.join(SOURCES)}"
            )
    return tuple(source for source in SOURCES if source in requested)
