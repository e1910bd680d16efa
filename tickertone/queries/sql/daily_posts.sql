-- Each coin's posts, votes, comments and sentiment per UTC day of creation.
SELECT coin_id, timezone('UTC', created_at)::DATE AS market_date, count(DISTINCT post_id) AS reddit_posts,
       sum(score)::BIGINT AS reddit_score, sum(num_comments)::BIGINT AS reddit_comments,
       avg(sentiment_compound) AS reddit_sentiment_avg
FROM silver_reddit_posts
GROUP BY ALL
