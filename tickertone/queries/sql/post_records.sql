-- Archived posts in the form that is landed.
SELECT id AS post_id, subreddit, title, left(coalesce(selftext, ''), 5000) AS selftext, author, score, upvote_ratio,
       num_comments,
       CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800 THEN replace(
           strftime(make_timestamp(round(created_utc * 1e6)::BIGINT), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
       END AS created_utc,
       url, concat('https://forum.example', permalink) AS permalink
FROM forum_posts
WHERE id != ''
