-- Current daily bars with 2025-03-24..28 replaced by merged live bars for symbols that have them (DuckDB).
WITH daily AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY version DESC) = 1
),
fresh AS (SELECT symbol, time,
       arg_min(open, (open_at, open)) FILTER (WHERE open IS NOT NULL AND open_at IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, (close_at, close)) FILTER (WHERE close IS NOT NULL AND close_at IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume
FROM (SELECT * FROM bar_states WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-28') GROUP BY symbol, time),
touched AS (SELECT DISTINCT symbol FROM fresh)
SELECT symbol, time, open, high, low, close, volume FROM daily
WHERE NOT (CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-28' AND symbol IN (SELECT symbol FROM touched))
UNION ALL SELECT * FROM fresh
