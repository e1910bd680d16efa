-- The first ingest of each article and coin.
SELECT DISTINCT ON (article_id, coin_id) *
FROM article_sightings
ORDER BY ingested_at ASC NULLS FIRST, COLUMNS(*) ASC NULLS LAST
