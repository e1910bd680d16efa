"""Queries for author activity, post engagement, coin co-mentions and story clusters."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import audience, network
from tickertone.queries.workspace import Workspace
from tickertone.runtime import materialize
from tickertone.sources.dataset import read_input


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's vote and comment growth rates from the versions that silver deduplication discards."""
    return audience.compute_engagement_growth(read_input(spark, data_dir, "raw_posts"))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per coin and day, then use the sketches to estimate weekly distinct posts and authors."""
    workspace = Workspace(spark, data_dir)
    sketches = workspace.warehouse.store(
        "daily_reach_sketches",
        audience.build_daily_reach_sketches(workspace.bronze("posts")),
    )
    return audience.weekly_reach(sketches)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of post votes and comment counts for each coin."""
    return audience.estimate_engagement_quantiles(Workspace(spark, data_dir).posts)


def approx_dominant_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors whose share of a coin's posts is large enough to bias its forum sentiment."""
    return audience.find_dominant_authors(Workspace(spark, data_dir).posts)


def coin_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin pairs mentioned together in articles and posts, with their counts and overlap."""
    workspace = Workspace(spark, data_dir)
    return network.compute_co_mentions(
        workspace.bronze("news"), workspace.bronze("posts")
    )


def coin_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's PageRank centrality in the co-mention graph."""
    workspace = Workspace(spark, data_dir)
    return network.compute_centrality(
        workspace.bronze("news"), workspace.bronze("posts")
    )


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retitled and reprinted articles into stories."""
    return network.story_clusters(Workspace(spark, data_dir).articles)


def daily_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily news volume and sentiment, counting each story once regardless of reprints."""
    articles = materialize(Workspace(spark, data_dir).articles.drop("summary"))
    return network.daily_stories(articles, network.story_clusters(articles))
