-- The whole market's news sentiment per UTC day and feed. An article's rows for several coins count once.
SELECT news_date, feed, count(*) AS articles, avg(score) AS sentiment_avg,
       count(*) FILTER (tone = 'positive') AS positive_articles,
       count(*) FILTER (tone = 'neutral') AS neutral_articles,
       count(*) FILTER (tone = 'negative') AS negative_articles
FROM (
    SELECT DISTINCT article_id, feed, timezone('UTC', event_at)::DATE AS news_date,
           sentiment_compound AS score, sentiment_label AS tone
    FROM silver_news_articles
)
GROUP BY ALL
