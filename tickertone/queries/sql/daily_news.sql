-- Each coin's articles and their sentiment per UTC day.
SELECT coin_id, timezone('UTC', event_at)::DATE AS market_date, count(DISTINCT article_id) AS news_articles,
       avg(sentiment_compound) AS news_sentiment_avg,
       count(*) FILTER (sentiment_label = 'positive') AS news_positive,
       count(*) FILTER (sentiment_label = 'negative') AS news_negative
FROM silver_news_articles
WHERE coin_id IS NOT NULL
GROUP BY ALL
