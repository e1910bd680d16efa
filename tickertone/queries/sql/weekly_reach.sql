-- The exact numbers of sightings, posts and authors per week that the sketches estimate: by coin, and over all coins.
SELECT coin_id, date_trunc('week', timezone('UTC', created_at))::DATE AS week_start, count(*) AS sightings,
       count(DISTINCT post_id) AS posts, count(DISTINCT nullif(author, '[deleted]')) AS authors
FROM (SELECT *, try_cast(created_utc AS TIMESTAMPTZ) AS created_at FROM raw_posts)
WHERE post_id IS NOT NULL AND coin_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY GROUPING SETS ((coin_id, week_start), (week_start))
