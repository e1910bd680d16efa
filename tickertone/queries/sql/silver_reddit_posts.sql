-- The latest ingest of each post and coin.
SELECT DISTINCT ON (post_id, coin_id) *
FROM post_sightings
ORDER BY ingested_at DESC NULLS LAST, COLUMNS(*) ASC NULLS LAST
