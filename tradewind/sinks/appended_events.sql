-- The event table after one append of every row to an empty table (DuckDB).
SELECT symbol, timestamp, date, event FROM corporate_events
