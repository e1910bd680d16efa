-- Calendar-day returns beside the day's sentiment.
SELECT coin_id, market_date, valid_close, return_1d, next_return,
       news_articles, news_sentiment_avg, reddit_posts, reddit_sentiment_avg
FROM fct_coin_daily
LEFT JOIN calendar_returns USING (coin_id, market_date)
WHERE market_date IS NOT NULL
