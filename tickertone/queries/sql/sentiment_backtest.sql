-- Holding the coins whose known news is positive, beside holding every priced coin.
WITH returns AS (
    SELECT market_date, count(*) AS priced_coins,
           count(*) FILTER (known_news_sentiment >= 0.05 - 1e-9) AS held_coins,
           coalesce(avg(coalesce(next_return, 0)) FILTER (known_news_sentiment >= 0.05 - 1e-9), 0) AS strategy_return,
           avg(coalesce(next_return, 0)) AS benchmark_return
    FROM calendar_returns
    LEFT JOIN sentiment_as_known USING (coin_id, market_date)
    GROUP BY market_date
), grown AS (
    SELECT *, product(1 + strategy_return) OVER (ORDER BY market_date) AS strategy_value,
           product(1 + benchmark_return) OVER (ORDER BY market_date) AS benchmark_value
    FROM returns
)
SELECT *, 1 - strategy_value / greatest(1, max(strategy_value) OVER (ORDER BY market_date)) AS drawdown
FROM grown
