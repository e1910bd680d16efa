-- The votes and comments that each post gained between its first and its last sighting.
SELECT *, score_gain / nullif((epoch_us(last_seen_at) - epoch_us(first_seen_at)) / 3.6e9, 0) AS score_per_hour
FROM (
    SELECT post_id, count(*) AS sightings, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
           last(score ORDER BY seen_at) - first(score ORDER BY seen_at) AS score_gain,
           last(comments ORDER BY seen_at) - first(comments ORDER BY seen_at) AS comment_gain
    FROM (
        SELECT post_id, try_cast(_ingested_at AS TIMESTAMPTZ) AS seen_at,
               max(score) AS score, max(num_comments) AS comments
        FROM raw_posts
        WHERE post_id IS NOT NULL AND seen_at IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY post_id
)
