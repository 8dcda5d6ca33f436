-- One bar per (symbol, day) merged from partial live states (DuckDB).
SELECT symbol, time,
       arg_min(open, (open_at, open)) FILTER (WHERE open IS NOT NULL AND open_at IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, (close_at, close)) FILTER (WHERE close IS NOT NULL AND close_at IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume
FROM bar_states GROUP BY symbol, time
