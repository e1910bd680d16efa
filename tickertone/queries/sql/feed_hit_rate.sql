-- How often each feed's positive and negative articles precede a move in their direction.
SELECT feed, sentiment_label, count(*) AS calls,
       count(*) FILTER (sign(next_return) = if(sentiment_label = 'positive', 1, -1)) AS hits,
       hits / calls AS hit_rate, avg(next_return) AS mean_next_return
FROM silver_news_articles AS article
JOIN calendar_returns AS move ON move.coin_id = article.coin_id AND market_date = timezone('UTC', event_at)::DATE
WHERE sentiment_label IN ('positive', 'negative') AND next_return IS NOT NULL
GROUP BY feed, sentiment_label
