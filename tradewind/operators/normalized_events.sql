-- Events projected on the stored schema; the given date passes through (DuckDB).
SELECT seq, symbol, timestamp, date, event FROM corporate_events
