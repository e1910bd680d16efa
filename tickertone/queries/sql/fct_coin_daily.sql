-- The daily coin fact, without its build time. A null day matches no measures.
SELECT coin_id, market_date, symbol, name, close_price_usd,
       CASE WHEN lag(close_price_usd) OVER by_day != 0 THEN close_price_usd / lag(close_price_usd) OVER by_day - 1 END
           AS price_change_pct_1d,
       min_observed_price_usd, max_observed_price_usd, market_cap_usd, volume_24h_usd,
       coalesce(COLUMNS('price_snapshots|news_articles'), 0), news_sentiment_avg,
       coalesce(COLUMNS('news_(positive|negative)|reddit_(posts|score|comments)'), 0), reddit_sentiment_avg
FROM (
    SELECT DISTINCT coin_id, market_date
    FROM (FROM daily_prices UNION ALL BY NAME FROM daily_news UNION ALL BY NAME FROM daily_posts)
)
LEFT JOIN daily_prices USING (coin_id, market_date)
LEFT JOIN daily_news USING (coin_id, market_date)
LEFT JOIN daily_posts USING (coin_id, market_date)
LEFT JOIN dim_coins USING (coin_id)
WINDOW by_day AS (PARTITION BY coin_id ORDER BY market_date NULLS FIRST)
