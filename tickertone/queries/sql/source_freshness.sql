-- When each coin and feed last delivered, measured from the latest ingest of all.
SELECT source_name, subject, max(ingested_at) AS last_ingested_at,
       ((SELECT epoch_us(max(ingested_at)) FROM bronze_lineage) - epoch_us(max(ingested_at))) / 3.6e9 AS age_hours,
       max(ingested_at) < (SELECT max(ingested_at) FROM bronze_lineage) - INTERVAL 12 HOUR AS stale
FROM bronze_lineage
WHERE subject IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY source_name, subject
