"""Queries for data quality checks and pipeline monitoring."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import checks
from tickertone.operators.sentiment import LABELS
from tickertone.plans import monitoring, quality
from tickertone.plans.silver import SILVER_SPECS
from tickertone.queries.workspace import Workspace
from tickertone.runtime import materialize, run_concurrently
from tickertone.sources.dataset import read_input
from tickertone.sources.warehouse import (
    ARTICLES,
    COINS,
    LANDING_FAULTS,
    POSTS,
    SNAPSHOTS,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market snapshots with a null update time."""
    return checks.NotNull("last_updated_at").violations(
        Workspace(spark, data_dir).snapshots
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate article IDs in bronze."""
    return checks.Unique("article_id").violations(
        read_input(spark, data_dir, "raw_news")
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ``(post_id, coin_id)`` keys in bronze."""
    return checks.UniqueCombination(("post_id", "coin_id")).violations(
        read_input(spark, data_dir, "raw_posts")
    )


def check_value_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market snapshots with a price outside the plausible range."""
    check = checks.ValueBetween("price_usd", 0, quality.MAX_PLAUSIBLE_PRICE)
    return check.violations(Workspace(spark, data_dir).snapshots)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article sentiment labels that are not among the accepted values."""
    return checks.AcceptedValues("sentiment_label", LABELS).violations(
        Workspace(spark, data_dir).articles
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fact rows whose coin is missing from the dimension because it was mentioned but never priced."""
    workspace = Workspace(spark, data_dir)
    coin_days_df = workspace.coin_days.selectExpr(
        "coin_id", "market_date", "news_articles", "reddit_posts"
    )
    return checks.Relationship("coin_id", COINS, "coin_id").violations(
        coin_days_df, workspace.coins
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from history and count the failures for each of the 25 declared checks."""
    return quality.quality_report(Workspace(spark, data_dir).all_tables().get)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined silver rows separately, and return the quarantined rows with their failed columns."""
    workspace = Workspace(spark, data_dir)
    silver_dfs = {
        SNAPSHOTS: workspace.snapshots,
        ARTICLES: workspace.articles,
        POSTS: workspace.posts,
    }
    run_concurrently(
        spark,
        lambda name: workspace.warehouse.store(name, silver_dfs[name]),
        silver_dfs,
    )
    return quality.quarantine(workspace.warehouse)


def unseen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files not yet loaded into bronze, flagging those that arrived out of order."""
    workspace = Workspace(spark, data_dir)
    return monitoring.unseen_files(
        workspace.read("landing_lines"), workspace.all_bronze()
    )


def landing_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw text of landed lines that are malformed or show schema drift, and return their faults."""
    workspace = Workspace(spark, data_dir)
    faults_df = monitoring.find_landing_faults(workspace.read("landing_lines"))
    return workspace.warehouse.store(LANDING_FAULTS, faults_df).drop("line_text")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver, counting kept, rejected and duplicate rows per source and ingestion date."""
    bronze_dfs = Workspace(spark, data_dir).all_bronze()
    # The ingestion time kept for each key doesn't depend on the other columns, so prune them.
    silver_dfs = {
        source: spec.deduplicate(
            spec.sightings(bronze_dfs[source]).select(*spec.keys, "ingested_at")
        )
        for source, spec in SILVER_SPECS.items()
    }
    return monitoring.layer_reconciliation(bronze_dfs, silver_dfs)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when data last arrived for each coin and feed, flagging those more than two runs behind."""
    return monitoring.source_freshness(Workspace(spark, data_dir).all_bronze())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps longer than nine hours in each coin's price history."""
    # Duplicate quotes don't affect gap detection, so skip deduplication.
    return monitoring.snapshot_gaps(
        SILVER_SPECS["markets"].sightings(read_input(spark, data_dir, "raw_markets"))
    )


def coin_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's name and ticker history with validity periods."""
    return monitoring.coin_name_history(Workspace(spark, data_dir).snapshots)


def shared_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins whose mentions are ambiguous because another coin has the same ticker."""
    return monitoring.shared_tickers(materialize(Workspace(spark, data_dir).coins))
