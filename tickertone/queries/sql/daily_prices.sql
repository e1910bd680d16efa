-- Each coin's close, range, size and volume per UTC day.
SELECT coin_id, timezone('UTC', last_updated_at)::DATE AS market_date,
       arg_max_null(price_usd, last_updated_at) AS close_price_usd,
       min(price_usd) AS min_observed_price_usd, max(price_usd) AS max_observed_price_usd,
       arg_max_null(market_cap_usd, last_updated_at) AS market_cap_usd,
       arg_max_null(volume_24h_usd, last_updated_at) AS volume_24h_usd, count(*) AS price_snapshots
FROM silver_coin_market_snapshots
GROUP BY ALL
