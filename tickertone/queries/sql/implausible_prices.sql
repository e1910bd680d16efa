-- Market snapshots with a price outside the plausible range.
SELECT * FROM silver_coin_market_snapshots WHERE price_usd NOT BETWEEN 0 AND 10000000
