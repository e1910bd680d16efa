-- Price level, volatility and news sentiment over each coin's trailing week.
SELECT today.coin_id, today.market_date, count(past.valid_close) AS priced_days, avg(past.valid_close) AS close_avg_7d,
       stddev_samp(past.return_1d) AS volatility_7d, sum(past.news_articles)::BIGINT AS news_articles_7d,
       sum(past.news_sentiment_avg * past.news_articles)
           / sum(past.news_articles) FILTER (past.news_sentiment_avg IS NOT NULL) AS news_sentiment_7d
FROM coin_day_returns AS today
JOIN coin_day_returns AS past ON past.coin_id = today.coin_id AND today.market_date - past.market_date BETWEEN 0 AND 6
GROUP BY today.coin_id, today.market_date
