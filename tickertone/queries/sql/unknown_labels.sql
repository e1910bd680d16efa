-- Unknown sentiment labels on articles.
SELECT sentiment_label, count(*) AS n
FROM silver_news_articles
WHERE sentiment_label NOT IN ('positive', 'neutral', 'negative')
GROUP BY ALL
