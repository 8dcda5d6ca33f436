-- Manifest of staged minute bars: rows per (run_date, symbol), failed when a timestamp is NULL (DuckDB).
SELECT run_date, symbol, count(*) AS record_count,
       CASE WHEN count(*) FILTER (WHERE timestamp IS NULL) > 0 THEN 'failed' ELSE 'success' END AS status
FROM minute_bars GROUP BY run_date, symbol
