-- Market snapshots without an update time.
SELECT * FROM silver_coin_market_snapshots WHERE last_updated_at IS NULL
