-- The 30 largest coins of each run.
SELECT _run_id AS run_id, coin_id, max(market_cap) AS market_cap,
       (row_number() OVER (PARTITION BY _run_id ORDER BY max(market_cap) DESC, coin_id))::INTEGER AS cap_rank
FROM raw_markets
WHERE _run_id IS NOT NULL AND coin_id IS NOT NULL AND market_cap IS NOT NULL
GROUP BY _run_id, coin_id
QUALIFY cap_rank <= 30
