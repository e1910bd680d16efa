-- Every bronze row accounted for, by source and ingest day.
SELECT landed.*, count(kept.source_name) AS silver_rows,
       bronze_rows - rejected_rows - count(kept.source_name) AS duplicate_rows
FROM (
    SELECT source_name, timezone('UTC', ingested_at)::DATE AS ingest_date, count(DISTINCT _source_file) AS source_files,
           count(*) AS bronze_rows, count(*) FILTER (NOT accepted) AS rejected_rows
    FROM bronze_lineage
    GROUP BY ALL
) AS landed
LEFT JOIN (
    SELECT 'markets' AS source_name, ingested_at FROM silver_coin_market_snapshots
    UNION ALL SELECT 'news', ingested_at FROM silver_news_articles
    UNION ALL SELECT 'posts', ingested_at FROM silver_reddit_posts
) AS kept
    ON kept.source_name = landed.source_name AND timezone('UTC', ingested_at)::DATE IS NOT DISTINCT FROM ingest_date
GROUP BY landed.source_name, ingest_date, source_files, bronze_rows, rejected_rows
