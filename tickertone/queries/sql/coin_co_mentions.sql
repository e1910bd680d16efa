-- The coins that share articles or posts, and the share of their documents that they have in common.
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY coin_id) AS coin_documents
    FROM (
        SELECT 'article' AS kind, article_id AS id, coin_id FROM silver_news_articles WHERE coin_id IS NOT NULL
        UNION ALL
        SELECT 'post', post_id, coin_id FROM silver_reddit_posts
    )
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b,
       count(*) FILTER (kind = 'article') AS shared_articles, count(*) FILTER (kind = 'post') AS shared_posts,
       count(*) / (max(a.coin_documents) + max(b.coin_documents) - count(*)) AS overlap
FROM mentions AS a
JOIN mentions AS b USING (kind, id)
WHERE a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id
