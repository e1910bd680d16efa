-- The silver rows that fail a row-level check, with their failing columns.
SELECT * FROM (
    SELECT 'silver_coin_market_snapshots' AS table_name, coin_id AS record_id, coin_id, last_updated_at AS record_at,
           concat_ws(',', if(last_updated_at IS NULL, 'last_updated_at', NULL),
                          if(price_usd NOT BETWEEN 0 AND 10000000, 'price_usd', NULL)) AS failed_columns
    FROM silver_coin_market_snapshots
    UNION ALL
    SELECT 'silver_news_articles', article_id, coin_id, event_at,
           concat_ws(',', if(event_at IS NULL, 'event_at', NULL),
                          if(abs(sentiment_compound) > 1, 'sentiment_compound', NULL),
                          if(sentiment_label NOT IN ('positive', 'neutral', 'negative'), 'sentiment_label', NULL))
    FROM silver_news_articles
    UNION ALL
    SELECT 'silver_reddit_posts', post_id, coin_id, created_at,
           concat_ws(',', if(created_at IS NULL, 'created_at', NULL),
                          if(abs(sentiment_compound) > 1, 'sentiment_compound', NULL))
    FROM silver_reddit_posts
)
WHERE failed_columns != ''
