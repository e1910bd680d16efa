-- Bronze market rows that have a coin and a price, typed.
SELECT coin_id, lower(symbol) AS symbol, name, try_cast(market_cap_rank AS INTEGER) AS market_cap_rank,
       current_price AS price_usd, market_cap AS market_cap_usd, total_volume AS volume_24h_usd,
       high_24h AS high_24h_usd, low_24h AS low_24h_usd, price_change_percentage_24h AS price_change_pct_24h,
       circulating_supply, try_cast(last_updated AS TIMESTAMPTZ) AS last_updated_at,
       try_cast(_ingested_at AS TIMESTAMPTZ) AS ingested_at, _run_id AS run_id
FROM raw_markets
WHERE coin_id IS NOT NULL AND current_price IS NOT NULL
