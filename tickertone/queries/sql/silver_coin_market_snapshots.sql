-- The latest ingest of each coin and update time.
SELECT DISTINCT ON (coin_id, last_updated_at) *
FROM market_sightings
ORDER BY ingested_at DESC NULLS LAST, COLUMNS(*) ASC NULLS LAST
