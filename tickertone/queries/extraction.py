"""Queries that extract stored responses into the landing zone."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.frames import union_by_name
from tickertone.plans import extract
from tickertone.queries.workspace import Workspace
from tickertone.runtime import run_concurrently
from tickertone.schemas import LANDED, SOURCES
from tickertone.sources import broken_feeds, feeds, listings, markets
from tickertone.sources.dataset import read_input


def market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one twelve-field record per coin in each valid market response, with its run ID."""
    return markets.market_records(
        markets.parse_market_responses(read_input(spark, data_dir, "market_payloads"))
    )


def coin_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins tracked in each run, with their search expressions."""
    return markets.coin_universe(market_records(spark, data_dir))


def top_coins(
    spark: SparkSession, data_dir: str, limit: int = markets.DEFAULT_COIN_LIMIT
) -> DataFrame:
    """Return the top coins by market cap for each run in the market history."""
    return markets.top_coins(read_input(spark, data_dir, "raw_markets"), limit)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per entry in each well-formed RSS or Atom response."""
    return feeds.explode_feed_entries(
        feeds.parse_feed_documents(read_input(spark, data_dir, "feed_payloads"))
    )


def broken_feed_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from the truncated or malformed documents that :func:`feed_entries` skips."""
    return broken_feeds.recover_entries(
        feeds.parse_feed_documents(read_input(spark, data_dir, "feed_payloads"))
    )


def listing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw posts from each successful forum search, keeping the first occurrence of each."""
    return listings.extract_listing_posts(
        listings.parse_search_pages(read_input(spark, data_dir, "listing_payloads"))
    )


def news_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run :func:`extract_news`: return the article records for every stored run without landing them."""
    return _build_source_rows(Workspace(spark, data_dir), "news")


def post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run :func:`extract_posts`: return the post records for every stored run without landing them."""
    return _build_source_rows(Workspace(spark, data_dir), "posts")


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market responses, feeds and coin searches that extraction skips, with the failure reason."""
    return extract.find_fetch_failures(Workspace(spark, data_dir).responses())


def extract_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the market records for every stored run and read them back."""
    return _extract_source(Workspace(spark, data_dir), "markets")


def extract_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the cleaned, scored and tagged articles for every stored run and read them back."""
    return _extract_source(Workspace(spark, data_dir), "news")


def extract_news_with_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land articles from both well-formed and malformed feeds, read them back and flag the recovered ones."""
    workspace = Workspace(spark, data_dir)
    articles_df = _extract_source(workspace, "news", recover_feeds=True)
    return broken_feeds.with_recovered_flag(
        articles_df, workspace.read("feed_payloads")
    )


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the scored posts for every stored run and searched coin, and read them back."""
    return _extract_source(Workspace(spark, data_dir), "posts")


def extract_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all three sources for every stored run and report the outcome per run and source."""
    workspace = Workspace(spark, data_dir)
    return extract.extract(
        workspace.responses(), workspace.lexicon, workspace.zone
    ).report()


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bronze history as a replayable landing zone and count the records written per run."""
    workspace = Workspace(spark, data_dir)

    def export_source(source: str) -> DataFrame:
        workspace.zone.write_runs(source, workspace.bronze(source))
        group_keys = aliased_exprs(
            run_id="_run_id", landing_path="_source_file", ingested_at="_ingested_at"
        )
        metadata_df = workspace.zone.read(source, fields=["_run_id", "_ingested_at"])
        return metadata_df.groupBy(*group_keys).agg(
            *aliased_exprs(source_name=f"'{source}'", records="count(*)")
        )

    counts_df = union_by_name(run_concurrently(spark, export_source, SOURCES).values())
    return counts_df.selectExpr(
        "source_name", "run_id", "landing_path", "records", "ingested_at"
    )


def _build_source_rows(workspace: Workspace, source: str) -> DataFrame:
    responses = workspace.responses()
    return extract.build_source_rows(
        source, responses, extract.get_valid_runs(responses.markets), workspace.lexicon
    )


def _extract_source(
    workspace: Workspace, source: str, recover_feeds: bool = False
) -> DataFrame:
    responses = replace(workspace.responses(), recover_feeds=recover_feeds)
    extraction = extract.extract(responses, workspace.lexicon, workspace.zone, [source])
    extraction.raise_errors()
    if source == "news":  # An empty run counts as a failure only for news.
        extraction.log_failures()
    return workspace.zone.read(source).selectExpr(*LANDED[source])
