-- Article ids that occur more than once in bronze.
SELECT article_id, count(*) AS n FROM raw_news WHERE article_id IS NOT NULL GROUP BY ALL HAVING n > 1
