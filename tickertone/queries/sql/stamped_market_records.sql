-- Market records stamped with the start of their run.
SELECT *, strftime(strptime(_run_id, '%Y%m%dT%H%M%SZ'), '%Y-%m-%dT%H:%M:%S+00:00') AS _ingested_at FROM market_records
