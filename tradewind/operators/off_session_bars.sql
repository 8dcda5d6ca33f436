-- Latest-delivered minute bars of listed symbols that are not a session slot (DuckDB).
WITH latest AS (
    SELECT m.*, l.exchange, make_timestamp((m.timestamp + 25200) * 1000000) AS time
    FROM minute_bars m JOIN listings l USING (symbol)
    WHERE m.timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY m.symbol, m.timestamp ORDER BY m.seq DESC) = 1
),
sessions(exchange, s, e) AS (
    VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
           ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
           ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870), ('hnx_derivative', 885, 885),
           ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
)
SELECT seq, symbol, time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
FROM latest b
WHERE NOT (second(time) = 0 AND EXISTS (
    SELECT 1 FROM sessions s WHERE s.exchange = b.exchange AND hour(time) * 60 + minute(time) BETWEEN s.s AND s.e))
