-- Every bronze row's source, file, ingest time and subject, and whether silver accepts it.
SELECT * EXCLUDE (_ingested_at), try_cast(_ingested_at AS TIMESTAMPTZ) AS ingested_at
FROM (
    SELECT 'markets' AS source_name, _source_file, _ingested_at, coin_id AS subject,
           coin_id IS NOT NULL AND current_price IS NOT NULL AS accepted
    FROM raw_markets
    UNION ALL
    SELECT 'news', _source_file, _ingested_at, feed, article_id IS NOT NULL FROM raw_news
    UNION ALL
    SELECT 'posts', _source_file, _ingested_at, coin_id, post_id IS NOT NULL AND coin_id IS NOT NULL FROM raw_posts
)
