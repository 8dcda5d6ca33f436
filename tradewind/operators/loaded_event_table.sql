-- Event table: symbols with a NULL timestamp rejected, latest seq per key, date re-derived (DuckDB).
SELECT symbol, timestamp, CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS date, event
FROM corporate_events e
WHERE symbol NOT IN (SELECT symbol FROM corporate_events WHERE timestamp IS NULL)
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
