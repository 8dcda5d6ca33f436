-- Per listed symbol and local day: raw, repeated, revised, off-grid, missing and null-close counts (DuckDB).
WITH raw AS (
    SELECT m.symbol, m.timestamp, m.seq, l.exchange,
           make_timestamp((m.timestamp + 25200) * 1000000) AS time,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM minute_bars m JOIN listings l USING (symbol) WHERE m.timestamp IS NOT NULL
),
sessions(exchange, s, e) AS (
    VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
           ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
           ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870), ('hnx_derivative', 885, 885),
           ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
),
per_time AS (
    SELECT symbol, exchange, timestamp, time, CAST(time AS DATE) AS date, count(*) AS n,
           count(DISTINCT (open, high, low, close, volume)) AS variants,
           arg_max(close IS NULL, seq) AS null_close,
           EXISTS (SELECT 1 FROM sessions s WHERE s.exchange = raw.exchange
                   AND hour(time) * 60 + minute(time) BETWEEN s.s AND s.e) AND second(time) = 0 AS on_grid
    FROM raw GROUP BY symbol, exchange, timestamp, time
),
slots AS (SELECT exchange, sum(e - s + 1) AS n_slots FROM sessions GROUP BY exchange)
SELECT p.symbol, p.date, CAST(sum(n) AS BIGINT) AS raw_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE variants > 1) AS revised_keys,
       count(*) FILTER (WHERE NOT on_grid) AS off_grid,
       CAST(any_value(sl.n_slots) - count(*) FILTER (WHERE on_grid) AS BIGINT) AS missing_slots,
       count(*) FILTER (WHERE null_close) AS null_close
FROM per_time p JOIN slots sl USING (exchange)
GROUP BY p.symbol, p.date
