"""Normalization and search of raw forum posts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import epoch_to_timestamp, format_iso_timestamp_micros
from tickertone.operators.ranking import top_k
from tickertone.operators.tagging import FORUM_TICKERS, CoinIndex, with_mentions
from tickertone.sources.listings import DEFAULT_MAX_PAGES

SELFTEXT_LENGTH = 5_000
"""Maximum length of a post record's body, in Unicode code points."""

SEARCH_PERIOD = timedelta(days=7)
PAGE_SIZE = 100


def post_records(
    posts: DataFrame, base_url: str, selftext_length: int = SELFTEXT_LENGTH
) -> DataFrame:
    """Convert raw posts to landing records with a ``post_id``, non-null body, ISO timestamp and absolute permalink."""
    return (
        posts.withColumnRenamed("id", "post_id")
        .filter("post_id != ''")
        .withColumn("created_utc", epoch_to_timestamp(F.col("created_utc")))
        .withColumns(
            {
                "selftext": F.expr(f"left(coalesce(selftext, ''), {selftext_length})"),
                "created_utc": format_iso_timestamp_micros(F.col("created_utc")),
                "permalink": F.concat_ws("", F.lit(base_url), "permalink"),
            }
        )
    )


def search_posts(
    posts: DataFrame,
    coins: DataFrame,
    subreddit: str,
    until: datetime,
    period: timedelta = SEARCH_PERIOD,
) -> DataFrame:
    """Return one row per post and coin whose name or ticker appears in the post's title or full body.

    Only posts created in ``subreddit`` during the ``period`` ending at ``until`` (inclusive) are searched.
    """
    start = (until - period).timestamp()
    end = until.timestamp()
    texts = (
        posts.filter(f"id != '' AND created_utc > {start}D AND created_utc <= {end}D")
        .filter(F.lower("subreddit") == F.lower(F.lit(subreddit)))
        .withColumn("created_at", epoch_to_timestamp(F.col("created_utc")))
        .selectExpr(
            "id AS post_id",
            "created_at",
            "stack(2, true, title, false, selftext) AS (in_title, text)",
        )
    )
    return (
        with_mentions(texts, F.col("text"), CoinIndex(coins, FORUM_TICKERS))
        .withColumn("coin_id", F.explode_outer("coin_ids"))
        .filter("coin_id IS NOT NULL")
        .groupBy("post_id", "coin_id")
        .agg(*aliased_exprs(created_at="max(created_at)", in_title="bool_or(in_title)"))
    )


def paginate_latest_hits(
    hits: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Rank and paginate each coin's latest :func:`search_posts` hits, as a forum search would."""
    order = [F.desc("created_at"), F.asc("post_id")]
    latest = top_k(
        hits.select("coin_id", "post_id", "created_at"),
        ["coin_id"],
        order,
        page_size * max_pages,
        "hit_no",
    )
    return latest.withColumn(
        "page_no", F.expr(f"int((hit_no - 1) div {page_size}) + 1")
    )
