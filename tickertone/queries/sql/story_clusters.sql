-- Each article's story: all that it can reach through equal links or titles.
WITH RECURSIVE linked AS (
    SELECT a.article_id, b.article_id AS other
    FROM silver_news_articles AS a JOIN silver_news_articles AS b USING (link) WHERE link != ''
    UNION
    SELECT a.article_id, b.article_id
    FROM silver_news_articles AS a JOIN silver_news_articles AS b USING (title) WHERE title != ''
), reachable AS (
    SELECT article_id, article_id AS other FROM silver_news_articles
    UNION
    SELECT reachable.article_id, linked.other FROM reachable JOIN linked ON linked.article_id = reachable.other
)
SELECT reachable.article_id, min(other) AS story_id, count(DISTINCT other) AS story_articles,
       min(event_at) AS story_started_at
FROM reachable
JOIN silver_news_articles AS member ON member.article_id = other
GROUP BY reachable.article_id
