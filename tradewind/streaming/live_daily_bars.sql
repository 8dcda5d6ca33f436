-- Daily bars from the latest delivery of each minute, no grid or session filter (DuckDB).
WITH latest AS (
    SELECT symbol, timestamp, seq,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM minute_bars WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
)
SELECT symbol, CAST(CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS TIMESTAMP) AS time,
       arg_min(open, timestamp) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
FROM latest GROUP BY 1, 2
