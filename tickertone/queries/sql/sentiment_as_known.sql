-- Each coin-day's final counts, beside the measures rebuilt from only the rows ingested by the end of that day.
WITH days AS (
    SELECT coin_id, market_date, coalesce(news_articles, 0) AS news_articles, coalesce(reddit_posts, 0) AS reddit_posts
    FROM daily_news FULL JOIN daily_posts USING (coin_id, market_date)
    WHERE market_date IS NOT NULL
), articles_then AS (
    SELECT DISTINCT ON (market_date, article_id, coin_id) *
    FROM article_sightings JOIN days USING (coin_id)
    WHERE timezone('UTC', ingested_at) < market_date + 1
    ORDER BY ingested_at, COLUMNS(*) ASC NULLS LAST
), posts_then AS (
    SELECT DISTINCT ON (market_date, post_id, coin_id) *
    FROM post_sightings JOIN days USING (coin_id)
    WHERE timezone('UTC', ingested_at) < market_date + 1
    ORDER BY ingested_at DESC, COLUMNS(*) ASC NULLS LAST
)
SELECT days.*, coalesce(news.n, 0) AS known_articles, news.sentiment AS known_news_sentiment,
       coalesce(posts.n, 0) AS known_posts, coalesce(posts.score, 0)::BIGINT AS known_score,
       posts.sentiment AS known_post_sentiment
FROM days
LEFT JOIN (
    SELECT coin_id, market_date, count(*) AS n, avg(sentiment_compound) AS sentiment
    FROM articles_then WHERE timezone('UTC', event_at)::DATE = market_date GROUP BY ALL
) AS news USING (coin_id, market_date)
LEFT JOIN (
    SELECT coin_id, market_date, count(*) AS n, sum(score) AS score, avg(sentiment_compound) AS sentiment
    FROM posts_then WHERE timezone('UTC', created_at)::DATE = market_date GROUP BY ALL
) AS posts USING (coin_id, market_date)
