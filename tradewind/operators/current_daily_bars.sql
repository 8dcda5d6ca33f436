-- Daily bars with superseded versions removed (DuckDB).
WITH daily AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY version DESC) = 1
)
SELECT * FROM daily
