-- Weekly bars (Monday start) of current daily bars (DuckDB).
WITH daily AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY version DESC) = 1
)
SELECT symbol, CAST(CAST(time AS DATE) - CAST((dayofweek(CAST(time AS DATE)) + 6) % 7 AS INTEGER) AS TIMESTAMP) AS time,
       arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
FROM daily
GROUP BY ALL
HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL
