-- Expected one-minute slots of each listed symbol-day with bars (DuckDB).
WITH listed AS (
    SELECT DISTINCT m.symbol, CAST(make_timestamp((m.timestamp + 25200) * 1000000) AS DATE) AS date, l.exchange
    FROM minute_bars m JOIN listings l USING (symbol) WHERE m.timestamp IS NOT NULL
),
sessions(exchange, s, e) AS (
    VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
           ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
           ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870), ('hnx_derivative', 885, 885),
           ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
)
SELECT d.symbol, d.date, CAST(d.date AS TIMESTAMP) + to_minutes(CAST(g.m AS BIGINT)) AS time, d.exchange
FROM listed d JOIN sessions s USING (exchange), generate_series(s.s, s.e) AS g(m)
