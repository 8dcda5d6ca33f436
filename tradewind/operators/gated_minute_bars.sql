-- Minute bars of (symbol, run_date) batches without a NULL timestamp (DuckDB).
WITH gated AS (
    SELECT * FROM minute_bars m
    WHERE NOT EXISTS (SELECT 1 FROM minute_bars x
                      WHERE x.symbol = m.symbol AND x.run_date = m.run_date AND x.timestamp IS NULL)
)
SELECT seq, symbol, timestamp, open, high, low, close, volume, run_date FROM gated
