-- Each coin's stories per day on which they broke, with their articles and their mean sentiment.
SELECT coin_id, timezone('UTC', broke_at)::DATE AS market_date, count(*) AS stories,
       sum(articles)::BIGINT AS story_articles, avg(sentiment) AS story_sentiment_avg
FROM (
    SELECT coin_id, min(event_at) AS broke_at, count(*) AS articles, avg(sentiment_compound) AS sentiment
    FROM silver_news_articles JOIN story_clusters USING (article_id)
    WHERE coin_id IS NOT NULL
    GROUP BY coin_id, story_id
)
GROUP BY ALL
