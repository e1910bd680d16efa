-- Bronze post rows that have a post and a coin, typed.
SELECT post_id, coin_id, subreddit, title, author, try_cast(score AS INTEGER) AS score, upvote_ratio,
       try_cast(num_comments AS INTEGER) AS num_comments, try_cast(created_utc AS TIMESTAMPTZ) AS created_at,
       permalink, sentiment_compound, sentiment_label, try_cast(_ingested_at AS TIMESTAMPTZ) AS ingested_at
FROM raw_posts
WHERE post_id IS NOT NULL AND coin_id IS NOT NULL
