-- Batches holding a NULL timestamp, with row counts (DuckDB).
SELECT symbol, run_date, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NULL) AS null_times
FROM minute_bars GROUP BY symbol, run_date HAVING count(*) FILTER (WHERE timestamp IS NULL) > 0
