"""Gold layer: the coin dimension and the two daily fact tables, built from silver.

Silver has one row per article or post and coin, so plain counts equal distinct counts here. Every measure
supports partial aggregation, which limits data skew from popular coins.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import timestamp_or_now, utc_day
from tickertone.operators.frames import create_empty_df, union_by_name
from tickertone.operators.sentiment import LABELS
from tickertone.schemas import (
    COIN,
    COIN_DAY,
    COIN_DAY_KEY,
    NEWS_MEASURES,
    POST,
    POST_MEASURES,
    PRICE_MEASURES,
)

MEASURES = PRICE_MEASURES | NEWS_MEASURES | POST_MEASURES


def build_coin_dimension(snapshots: DataFrame) -> DataFrame:
    """Build one row per coin, with the values of its latest snapshot and the timestamp of its first."""
    candidates = snapshots.withColumnsRenamed(
        {"price_usd": "latest_price_usd", "market_cap_usd": "latest_market_cap_usd"}
    ).withColumn("first_seen_at", F.col("last_updated_at"))
    return _get_latest_per_coin(candidates, "struct(last_updated_at)")


def merge_coin_dimension(existing_coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert new or corrected ``snapshots`` into ``existing_coins`` without reading the snapshot history."""
    candidates = union_by_name(
        [
            existing_coins,
            build_coin_dimension(snapshots).withColumn("fresh", F.lit(True)),
        ]
    )
    return _get_latest_per_coin(candidates, "struct(last_updated_at, fresh)")


def _get_latest_per_coin(candidates: DataFrame, order_by: str) -> DataFrame:
    """Return the latest row for each coin, with its earliest ``first_seen_at``.

    Nulls sort first in the ``order_by`` struct, so a null timestamp is selected only if the coin has no other.
    """
    attributes = ", ".join(
        name for name in COIN if name not in ("coin_id", "first_seen_at")
    )
    return (
        candidates.groupBy("coin_id")
        .agg(
            *aliased_exprs(
                latest=f"max_by(struct({attributes}), {order_by})",
                first_seen_at="min(first_seen_at)",
            )
        )
        .selectExpr("coin_id", "latest.*", "first_seen_at")
    )


@dataclass(frozen=True)
class _RollupSpec:
    """One source's daily measures, defined as SQL aggregates over the ``values`` selected from its silver table."""

    time_column: str
    values: tuple[str, ...]
    measures: dict[str, str]

    def rows(self, silver: DataFrame) -> DataFrame:
        with_date = silver.withColumn("market_date", utc_day(F.col(self.time_column)))
        return with_date.selectExpr(*COIN_DAY_KEY, *self.values)

    def __call__(self, silver: DataFrame) -> DataFrame:
        return (
            self.rows(silver)
            .groupBy(*COIN_DAY_KEY)
            .agg(*aliased_exprs(**self.measures))
        )


_PRICE_ROLLUP = _RollupSpec(
    "last_updated_at",
    values=(
        "true AS is_snapshot",
        "last_updated_at",
        "price_usd",
        "market_cap_usd",
        "volume_24h_usd",
    ),
    measures={
        "close_price_usd": "max_by(price_usd, last_updated_at)",
        "min_observed_price_usd": "min(price_usd)",
        "max_observed_price_usd": "max(price_usd)",
        "market_cap_usd": "max_by(market_cap_usd, last_updated_at)",
        "volume_24h_usd": "max_by(volume_24h_usd, last_updated_at)",
        "price_snapshots": "count(is_snapshot)",
    },
)
_NEWS_ROLLUP = _RollupSpec(
    "event_at",
    values=(
        "true AS is_article",
        "sentiment_compound AS article_sentiment",
        "sentiment_label AS article_label",
    ),
    measures={
        "news_articles": "count(is_article)",
        "news_sentiment_avg": "avg(article_sentiment)",
        "news_positive": "count_if(article_label = 'positive')",
        "news_negative": "count_if(article_label = 'negative')",
    },
)
_POST_ROLLUP = _RollupSpec(
    "created_at",
    values=(
        "true AS is_post",
        "score",
        "num_comments",
        "sentiment_compound AS post_sentiment",
    ),
    measures={
        "reddit_posts": "count(is_post)",
        "reddit_score": "sum(score)",
        "reddit_comments": "sum(num_comments)",
        "reddit_sentiment_avg": "avg(post_sentiment)",
    },
)


def daily_prices(snapshots: DataFrame) -> DataFrame:
    """Aggregate the close, price range, market cap and volume per coin and day.

    Closing values come from the day's last snapshot, even if they are null.
    """
    return _PRICE_ROLLUP(snapshots)


def daily_news(articles: DataFrame, with_untagged: bool = False) -> DataFrame:
    """Aggregate article counts and sentiment per coin and day, optionally with untagged articles under a null coin."""
    return _NEWS_ROLLUP(
        articles if with_untagged else articles.filter("coin_id IS NOT NULL")
    )


def daily_posts(posts: DataFrame) -> DataFrame:
    """Aggregate post counts, scores, comments and sentiment per coin and post creation date."""
    return _POST_ROLLUP(posts)


def coin_days(
    snapshots: DataFrame, articles: DataFrame, posts: DataFrame | None = None
) -> DataFrame:
    """Aggregate all daily measures for every day on which a coin has a price, an article or a post.

    Missing counts and sums default to 0. A coin's rows with null timestamps produce a row with a null date and empty
    measures, which the quality checks report. Without ``posts``, the forum columns are kept but empty.
    """
    posts = create_empty_df(snapshots.sparkSession, POST) if posts is None else posts
    measures = _PRICE_ROLLUP.measures | _NEWS_ROLLUP.measures | _POST_ROLLUP.measures
    guarded_exprs = {
        name: f"if(market_date IS NULL, NULL, {measure})"
        for name, measure in measures.items()
    }
    agg_exprs = {
        name: f"coalesce({expr}, 0)" if MEASURES[name] == "bigint" else expr
        for name, expr in guarded_exprs.items()
    }
    # A single aggregation over the union replaces three rollups and the outer joins between them.
    unioned = union_by_name(
        [
            _PRICE_ROLLUP.rows(snapshots),
            _NEWS_ROLLUP.rows(articles),
            _POST_ROLLUP.rows(posts),
        ]
    ).filter("coin_id IS NOT NULL")
    return unioned.groupBy(*COIN_DAY_KEY).agg(*aliased_exprs(**agg_exprs))


def with_price_change(daily_df: DataFrame) -> DataFrame:
    """Add the fractional change in close price since the coin's previous row, which may not be the previous day."""
    previous_close = "lag(close_price_usd) OVER (PARTITION BY coin_id ORDER BY market_date NULLS FIRST)"
    return daily_df.withColumn(
        "price_change_pct_1d",
        F.expr(f"try_divide(close_price_usd, {previous_close}) - 1"),
    )


def with_coin_names(daily_df: DataFrame, coins: DataFrame) -> DataFrame:
    """Set ``symbol`` and ``name`` to the current values in the coin dimension, or to null for unmatched coins."""
    return daily_df.drop("symbol", "name").join(
        coins.selectExpr("coin_id", "symbol", "name"), "coin_id", "left"
    )


def build_coin_daily_fact(
    daily_df: DataFrame, coins: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build the daily coin fact from :func:`coin_days` output, adding price change, coin names and build timestamp."""
    return (
        with_coin_names(with_price_change(daily_df), coins)
        .selectExpr(*COIN_DAY)
        .withColumn("_built_at", timestamp_or_now(now))
    )


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate silver articles across coins. Rows that differ in feed, date or sentiment remain distinct."""
    with_date = articles.withColumn("news_date", utc_day(F.col("event_at")))
    return with_date.selectExpr(
        "article_id", "feed", "news_date", "sentiment_compound", "sentiment_label"
    ).distinct()


def build_market_sentiment_fact(articles: DataFrame) -> DataFrame:
    """Aggregate market-wide news sentiment per day and feed, including untagged articles."""
    label_counts = {
        f"{label}_articles": f"count_if(sentiment_label = '{label}')"
        for label in LABELS
    }
    return (
        deduplicate_articles(articles)
        .groupBy("news_date", "feed")
        .agg(
            *aliased_exprs(
                articles="count(*)",
                sentiment_avg="avg(sentiment_compound)",
                **label_counts,
            )
        )
    )
