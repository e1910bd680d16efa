-- Each unbroken stretch of a coin's snapshots with the same name and ticker.
SELECT coin_id, (row_number() OVER by_start)::INTEGER AS version_no, symbol, name, valid_from,
       lead(valid_from) OVER by_start AS valid_to, snapshots
FROM (
    SELECT coin_id, symbol, name, min(last_updated_at) AS valid_from, count(*) AS snapshots
    FROM (
        SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY last_updated_at)
                  - row_number() OVER (PARTITION BY coin_id, symbol, name ORDER BY last_updated_at) AS island
        FROM silver_coin_market_snapshots
        WHERE last_updated_at IS NOT NULL AND name != '' AND symbol != ''
    )
    GROUP BY coin_id, symbol, name, island
)
WINDOW by_start AS (PARTITION BY coin_id ORDER BY valid_from)
