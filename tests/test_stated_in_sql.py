"""Tests that each query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support import assert_same_rows, collect_tuples
from tickertone.queries import community, extraction, layers, quality, studies, text

QUERIES = {
    "market_records": extraction.market_records,
    "coin_universe": extraction.coin_universe,
    "top_coins": extraction.top_coins,
    "post_records": text.post_records,
    "market_sightings": layers.market_typed,
    "article_sightings": layers.news_typed,
    "post_sightings": layers.posts_typed,
    "silver_coin_market_snapshots": layers.silver_coin_market_snapshots,
    "silver_news_articles": layers.silver_news_articles,
    "silver_reddit_posts": layers.silver_reddit_posts,
    "dim_coins": layers.dim_coins,
    "daily_prices": layers.daily_prices,
    "daily_news": layers.daily_news,
    "daily_posts": layers.daily_posts,
    "fct_coin_daily": layers.fct_coin_daily,
    "fct_market_sentiment_daily": layers.fct_market_sentiment_daily,
    "snapshots_without_time": quality.check_not_null,
    "repeated_article_ids": quality.check_unique,
    "repeated_post_keys": quality.check_unique_combination,
    "implausible_prices": quality.check_value_between,
    "unknown_labels": quality.check_accepted_values,
    "unpriced_coin_days": quality.check_relationships,
    "quality_report": quality.quality_report,
    "silver_quarantine": quality.silver_quarantine,
    "unseen_files": quality.unseen_files,
    "layer_reconciliation": quality.layer_reconciliation,
    "source_freshness": quality.source_freshness,
    "snapshot_gaps": quality.snapshot_gaps,
    "coin_name_history": quality.coin_name_history,
    "shared_tickers": quality.shared_tickers,
    "coin_day_returns": studies.coin_day_returns,
    "rolling_coin_metrics": studies.rolling_coin_metrics,
    "attention_spikes": studies.attention_spikes,
    "sentiment_lead_lag": studies.sentiment_lead_lag,
    "sentiment_as_known": studies.sentiment_as_known,
    "feed_hit_rate": studies.feed_hit_rate,
    "news_price_impact": studies.news_price_impact,
    "market_overview_daily": studies.market_overview_daily,
    "sentiment_backtest": studies.sentiment_backtest,
    "coin_market_beta": studies.coin_market_beta,
    "post_engagement_growth": community.post_engagement_growth,
    "coin_co_mentions": community.coin_co_mentions,
    "story_clusters": community.story_clusters,
    "daily_stories": community.daily_stories,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, odd_tables, name):
    expected = odd_tables.stated(name)
    assert expected, "an empty result would prove nothing"
    assert_same_rows(
        QUERIES[name](spark, odd_tables.folder).drop("_built_at"), expected
    )


def test_report_sorts_by_date_and_article_count_descending(spark, tables):
    report = studies.sentiment_vs_next_move(spark, tables.folder)
    sort_keys = collect_tuples(report, "market_date", "news_articles")
    assert sort_keys == sorted(sort_keys, reverse=True)
    assert_same_rows(report, tables.stated("sentiment_vs_next_move"))
