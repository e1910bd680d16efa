-- Consecutive snapshots of a coin that are more than nine hours apart.
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours,
       greatest(timezone('UTC', gap_end)::DATE - timezone('UTC', gap_start)::DATE - 1, 0)::INTEGER AS missing_days
FROM (
    SELECT coin_id, lag(last_updated_at) OVER (PARTITION BY coin_id ORDER BY last_updated_at) AS gap_start,
           last_updated_at AS gap_end
    FROM silver_coin_market_snapshots
    WHERE last_updated_at IS NOT NULL
)
WHERE gap_hours > 9
