"""Queries that relate sentiment and attention to prices."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import gold, studies
from tickertone.queries.workspace import Workspace


def sentiment_vs_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's daily news sentiment with its next price move, by descending date and article count."""
    return studies.sentiment_vs_next_move(
        gold.with_price_change(Workspace(spark, data_dir).coin_days)
    )


def coin_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar-day and next-day returns per coin and day, alongside sentiment."""
    return Workspace(spark, data_dir).returns


def rolling_coin_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's price, volatility and news sentiment metrics over a rolling seven-day window."""
    return studies.compute_rolling_metrics(Workspace(spark, data_dir).returns)


def attention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a coin's mentions spike relative to the prior week, with the surrounding price moves."""
    return studies.attention_spikes(Workspace(spark, data_dir).returns)


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether news and forum sentiment lead or lag each coin's price moves by up to three days."""
    return studies.sentiment_lead_lag(Workspace(spark, data_dir).returns)


def sentiment_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time news and forum metrics per coin, as of the end of each day."""
    workspace = Workspace(spark, data_dir)
    return studies.sentiment_as_known(
        workspace.bronze("news"), workspace.bronze("posts")
    )


def feed_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each feed's positive and negative articles precede a price move in the same direction."""
    workspace = Workspace(spark, data_dir)
    return studies.feed_hit_rate(
        workspace.articles, gold.daily_prices(workspace.snapshots)
    )


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged article with its coin's last price before publication and the price one day later."""
    workspace = Workspace(spark, data_dir)
    return studies.news_price_impact(workspace.articles, workspace.snapshots)


def market_overview_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily total market cap, market breadth, top coin and news sentiment."""
    workspace = Workspace(spark, data_dir)
    return studies.build_market_overview(
        gold.daily_prices(workspace.snapshots),
        gold.build_market_sentiment_fact(workspace.articles),
    )


def sentiment_backtest(
    spark: SparkSession, data_dir: str, min_sentiment: float = 0.05
) -> DataFrame:
    """Backtest holding the coins with positive news each day, comparing growth and losses to an all-coin benchmark."""
    prices_df = gold.daily_prices(Workspace(spark, data_dir).snapshots)
    return studies.sentiment_backtest(
        prices_df, sentiment_as_known(spark, data_dir), min_sentiment
    )


def coin_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's market beta from daily returns."""
    return studies.compute_market_beta(
        gold.daily_prices(Workspace(spark, data_dir).snapshots)
    )
