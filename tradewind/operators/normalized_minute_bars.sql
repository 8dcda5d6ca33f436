-- Raw minute bars with local datetime and date; NaN as NULL (DuckDB).
SELECT symbol, timestamp, make_timestamp((timestamp + 25200) * 1000000) AS datetime,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS date, seq, run_date
FROM minute_bars
