-- Stored daily bars against merged live states on the days the live states cover (DuckDB).
WITH live AS (
    SELECT symbol, time,
           arg_max(close, (close_at, close)) FILTER (WHERE close IS NOT NULL AND close_at IS NOT NULL) AS live_close,
           coalesce(sum(volume), 0.0) AS live_volume
    FROM bar_states GROUP BY symbol, time
),
history AS (
    SELECT symbol, time, close AS history_close, volume AS history_volume FROM daily_bars
    WHERE time IN (SELECT DISTINCT time FROM bar_states)
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY version DESC) = 1
)
SELECT coalesce(h.symbol, l.symbol) AS symbol, coalesce(h.time, l.time) AS time,
       h.history_close, l.live_close, l.live_close - h.history_close AS close_diff,
       h.history_volume, l.live_volume,
       CASE WHEN h.symbol IS NOT NULL AND l.symbol IS NOT NULL THEN 'both'
            WHEN h.symbol IS NOT NULL THEN 'history_only' ELSE 'live_only' END AS side
FROM history h FULL OUTER JOIN live l ON h.symbol = l.symbol AND h.time = l.time
