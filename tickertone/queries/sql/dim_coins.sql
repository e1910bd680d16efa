-- Each coin's latest snapshot, with the time of its first.
SELECT DISTINCT ON (coin_id)
       coin_id, symbol, name, market_cap_rank, price_usd AS latest_price_usd, market_cap_usd AS latest_market_cap_usd,
       last_updated_at,
       (SELECT min(last_updated_at) FROM silver_coin_market_snapshots WHERE coin_id = latest.coin_id) AS first_seen_at
FROM silver_coin_market_snapshots AS latest
ORDER BY last_updated_at DESC NULLS LAST
