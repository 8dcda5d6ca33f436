-- The event rows an export must read back exactly (DuckDB).
SELECT seq, symbol, timestamp, date, event FROM corporate_events
