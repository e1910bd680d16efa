-- Each tagged article with its coin's last price in the day before it and in the day after it.
SELECT *, price_after / price_before - 1 AS price_change
FROM (
    SELECT article_id, article.coin_id, event_at, sentiment_compound,
           max(last_updated_at) FILTER (last_updated_at <= event_at) AS before_at,
           arg_max(price_usd, last_updated_at) FILTER (last_updated_at <= event_at) AS price_before,
           max(last_updated_at) FILTER (last_updated_at > event_at) AS after_at,
           arg_max(price_usd, last_updated_at) FILTER (last_updated_at > event_at) AS price_after
    FROM silver_news_articles AS article
    LEFT JOIN silver_coin_market_snapshots AS price
        ON price.coin_id = article.coin_id AND price_usd > 0 AND price_usd <= 10000000
        AND last_updated_at > event_at - INTERVAL 24 HOUR AND last_updated_at <= event_at + INTERVAL 24 HOUR
    WHERE article.coin_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
)
