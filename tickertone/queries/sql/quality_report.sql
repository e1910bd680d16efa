-- The failures of each declared check. Repeated keys and unknown labels count once each, all else by row.
SELECT * FROM (VALUES
    ('raw_markets', 'not_null', '_source_file', (SELECT count(*) - count(_source_file) FROM raw_markets)),
    ('raw_news', 'not_null', '_source_file', (SELECT count(*) - count(_source_file) FROM raw_news)),
    ('raw_posts', 'not_null', '_source_file', (SELECT count(*) - count(_source_file) FROM raw_posts)),
    ('silver_coin_market_snapshots', 'unique_combination', 'coin_id,last_updated_at', (SELECT count(*) FROM (
        SELECT 1 FROM silver_coin_market_snapshots GROUP BY coin_id, last_updated_at HAVING count(*) > 1))),
    ('silver_coin_market_snapshots', 'not_null', 'coin_id',
        (SELECT count(*) - count(coin_id) FROM silver_coin_market_snapshots)),
    ('silver_coin_market_snapshots', 'not_null', 'last_updated_at', (SELECT count(*) FROM snapshots_without_time)),
    ('silver_coin_market_snapshots', 'not_null', 'price_usd',
        (SELECT count(*) - count(price_usd) FROM silver_coin_market_snapshots)),
    ('silver_coin_market_snapshots', 'value_between', 'price_usd', (SELECT count(*) FROM implausible_prices)),
    ('silver_news_articles', 'unique_combination', 'article_id,coin_id', (SELECT count(*) FROM (
        SELECT 1 FROM silver_news_articles GROUP BY article_id, coin_id HAVING count(*) > 1))),
    ('silver_news_articles', 'not_null', 'article_id', (SELECT count(*) - count(article_id) FROM silver_news_articles)),
    ('silver_news_articles', 'not_null', 'event_at', (SELECT count(*) - count(event_at) FROM silver_news_articles)),
    ('silver_news_articles', 'value_between', 'sentiment_compound',
        (SELECT count(*) FROM silver_news_articles WHERE abs(sentiment_compound) > 1)),
    ('silver_news_articles', 'accepted_values', 'sentiment_label', (SELECT count(*) FROM unknown_labels)),
    ('silver_reddit_posts', 'unique_combination', 'post_id,coin_id', (SELECT count(*) FROM (
        SELECT 1 FROM silver_reddit_posts GROUP BY post_id, coin_id HAVING count(*) > 1))),
    ('silver_reddit_posts', 'not_null', 'post_id', (SELECT count(*) - count(post_id) FROM silver_reddit_posts)),
    ('silver_reddit_posts', 'not_null', 'coin_id', (SELECT count(*) - count(coin_id) FROM silver_reddit_posts)),
    ('silver_reddit_posts', 'value_between', 'sentiment_compound',
        (SELECT count(*) FROM silver_reddit_posts WHERE abs(sentiment_compound) > 1)),
    ('dim_coins', 'unique', 'coin_id',
        (SELECT count(*) FROM (SELECT 1 FROM dim_coins GROUP BY coin_id HAVING count(coin_id) > 1))),
    ('dim_coins', 'not_null', 'coin_id', (SELECT count(*) - count(coin_id) FROM dim_coins)),
    ('fct_coin_daily', 'unique_combination', 'coin_id,market_date',
        (SELECT count(*) FROM (SELECT 1 FROM fct_coin_daily GROUP BY coin_id, market_date HAVING count(*) > 1))),
    ('fct_coin_daily', 'not_null', 'coin_id', (SELECT count(*) - count(coin_id) FROM fct_coin_daily)),
    ('fct_coin_daily', 'not_null', 'market_date', (SELECT count(*) - count(market_date) FROM fct_coin_daily)),
    ('fct_coin_daily', 'relationships', 'coin_id', (SELECT count(*) FROM unpriced_coin_days)),
    ('fct_coin_daily', 'value_between', 'news_sentiment_avg',
        (SELECT count(*) FROM fct_coin_daily WHERE abs(news_sentiment_avg) > 1)),
    ('fct_market_sentiment_daily', 'unique_combination', 'news_date,feed', (SELECT count(*) FROM (
        SELECT 1 FROM fct_market_sentiment_daily GROUP BY news_date, feed HAVING count(*) > 1)))
) AS report(table_name, check_name, column_names, failures)
