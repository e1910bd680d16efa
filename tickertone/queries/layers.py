"""Queries that build or update the silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.frames import union_by_name
from tickertone.plans import build, catalog, gold, incremental
from tickertone.plans.bronze import load_bronze
from tickertone.plans.silver import SILVER_SPECS
from tickertone.queries.workspace import Workspace
from tickertone.sources.warehouse import (
    ARTICLES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    POSTS,
    SNAPSHOTS,
)

_MIDNIGHT_SQL_TEMPLATE = "timestamp_seconds(86400L * unix_date({}))"

# Expressions that project each derived table onto a common summary schema: coin, label, timestamp, measure and tally.
_SUMMARY_COLUMNS = {
    SNAPSHOTS: ("coin_id", "run_id", "last_updated_at", "price_usd", "market_cap_rank"),
    ARTICLES: ("coin_id", "article_id", "event_at", "sentiment_compound", "NULL"),
    POSTS: ("coin_id", "post_id", "created_at", "sentiment_compound", "score"),
    COINS: ("coin_id", "name", "first_seen_at", "latest_price_usd", "market_cap_rank"),
    COIN_DAYS: (
        "coin_id",
        "name",
        _MIDNIGHT_SQL_TEMPLATE.format("market_date"),
        "price_change_pct_1d",
        "price_snapshots + news_articles + reddit_posts",
    ),
    FEED_DAYS: (
        "NULL",
        "feed",
        _MIDNIGHT_SQL_TEMPLATE.format("news_date"),
        "sentiment_avg",
        "articles",
    ),
}


def market_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze quotes that have a coin and a price, cast to silver types, before deduplication."""
    return SILVER_SPECS["markets"].sightings(
        Workspace(spark, data_dir).bronze("markets")
    )


def news_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze article records with their event time, cast to silver types, before deduplication."""
    return SILVER_SPECS["news"].sightings(Workspace(spark, data_dir).bronze("news"))


def posts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze post records for each coin, cast to silver types, before deduplication."""
    return SILVER_SPECS["posts"].sightings(Workspace(spark, data_dir).bronze("posts"))


def silver_coin_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver market table, keeping the latest ingested row per coin and update time."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(SNAPSHOTS, workspace.snapshots)


def silver_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver news table, keeping the earliest ingested row per article and coin."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(ARTICLES, workspace.articles)


def silver_reddit_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver forum table: one row per post and coin, with the latest score and comment count."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(POSTS, workspace.posts)


def dim_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the coin dimension: the latest attributes and first-seen time of every coin with price history."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(COINS, workspace.coins)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily close, price range, market cap and volume per coin."""
    return gold.daily_prices(Workspace(spark, data_dir).snapshots)


def daily_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily article counts and sentiment per coin."""
    return gold.daily_news(Workspace(spark, data_dir).articles)


def daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forum post count, score, comment count and sentiment per coin and creation date."""
    return gold.daily_posts(Workspace(spark, data_dir).posts)


def fct_coin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily coin fact table: close, return and market cap, plus news and forum volume and sentiment."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(COIN_DAYS, workspace.fact)


def fct_market_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market-wide news sentiment per day and feed."""
    workspace = Workspace(spark, data_dir)
    return workspace.warehouse.store(
        FEED_DAYS, gold.build_market_sentiment_fact(workspace.articles)
    )


def medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files on top of the history, rebuild and validate all nine tables, and return the daily fact."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    build.build(workspace.zone, workspace.warehouse)
    return workspace.warehouse.read(COIN_DAYS)


def build_without_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the tables from history with posts disabled, and return the daily fact with all columns."""
    workspace = Workspace(spark, data_dir).with_history(
        build.get_active_sources(with_posts=False)
    )
    build.build(None, workspace.warehouse, with_posts=False)
    return workspace.warehouse.read(COIN_DAYS)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from history with data quality gates and report the status of each table."""
    return build.build_with_quality_gates(
        Workspace(spark, data_dir).with_history().warehouse
    ).report()


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and land every stored run, build from the whole landing zone, and return the daily fact."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    extraction = build.refresh(
        workspace.responses(), workspace.lexicon, workspace.zone, workspace.warehouse
    ).runs
    extraction.raise_errors()
    extraction.log_failures()
    return workspace.warehouse.read(COIN_DAYS)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish from history, repeat with the landed files, then profile the columns from a new session."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    for zone in (None, workspace.zone):
        build.rebuild_tables(zone, workspace.warehouse)
        workspace.warehouse.publish()
    return workspace.warehouse.store(
        "column_profile", catalog.profile_columns(spark.newSession())
    )


def silver_markets_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed quotes into the silver market table and flag the changed rows."""
    return _merge_new_files(Workspace(spark, data_dir), "markets")


def silver_news_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed articles into the silver news table and flag the changed rows."""
    return _merge_new_files(Workspace(spark, data_dir), "news")


def silver_posts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed posts into the silver forum table and flag the changed rows."""
    return _merge_new_files(Workspace(spark, data_dir), "posts")


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact from history, update it with the newly landed files, and return the changed rows."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    build.rebuild_tables(None, workspace.warehouse)
    return incremental.update_tables(workspace.zone, workspace.warehouse)


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from history, load the newly landed files incrementally, and list all silver and gold rows."""
    workspace = Workspace(spark, data_dir).with_history_and_landed_files()
    build.rebuild_tables(None, workspace.warehouse)
    incremental.update_tables(workspace.zone, workspace.warehouse)
    return union_by_name(
        workspace.warehouse.read(table_name)
        .selectExpr(f"'{table_name}'", *summary_exprs)
        .toDF("table_name", "coin_id", "label", "record_at", "measure", "tally")
        for table_name, summary_exprs in _SUMMARY_COLUMNS.items()
    )


def _merge_new_files(space: Workspace, source: str) -> DataFrame:
    warehouse = space.with_history_and_landed_files([source]).warehouse
    build.rebuild_table(warehouse, SILVER_SPECS[source].table_name)
    load_bronze(space.zone, warehouse, source)
    return incremental.merge_with_changes(warehouse, source)
