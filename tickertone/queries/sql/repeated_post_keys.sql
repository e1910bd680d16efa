-- Combinations of post and coin that occur more than once in bronze.
SELECT post_id, coin_id, count(*) AS n FROM raw_posts GROUP BY ALL HAVING n > 1
