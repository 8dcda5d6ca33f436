-- Raw events whose local date is 2025-03-14 (DuckDB).
SELECT seq, symbol, timestamp, make_timestamp((timestamp + 25200) * 1000000) AS datetime, event FROM corporate_events
WHERE CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) = DATE '2025-03-14'
