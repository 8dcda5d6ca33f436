-- One bar per (symbol, timestamp): the highest seq (DuckDB).
SELECT symbol, timestamp, seq, open, high, low, close, volume, run_date
FROM minute_bars WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
