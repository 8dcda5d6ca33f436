-- Final minute table after replaying runs in order, each replacing its symbol-days (DuckDB).
WITH gated AS (
    SELECT * FROM minute_bars m
    WHERE NOT EXISTS (SELECT 1 FROM minute_bars x
                      WHERE x.symbol = m.symbol AND x.run_date = m.run_date AND x.timestamp IS NULL)
),
dated AS (
    SELECT *, CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS d FROM gated
),
last_runs AS (
    SELECT * FROM dated QUALIFY run_date = max(run_date) OVER (PARTITION BY symbol, d)
),
bars AS (
    SELECT symbol, timestamp, seq, make_timestamp((timestamp + 25200) * 1000000) AS time,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM last_runs
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
),
listed AS (
    SELECT b.*, CAST(b.time AS DATE) AS date, l.exchange AS exchange
    FROM bars b JOIN listings l USING (symbol)
),
sessions(exchange, s, e) AS (
    VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
           ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
           ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870), ('hnx_derivative', 885, 885),
           ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
),
days AS (SELECT DISTINCT symbol, date, exchange FROM listed),
grid AS (
    SELECT d.symbol, d.date, CAST(d.date AS TIMESTAMP) + to_minutes(CAST(g.m AS BIGINT)) AS time
    FROM days d JOIN sessions s USING (exchange), generate_series(s.s, s.e) AS g(m)
),
aligned AS (
    SELECT g.symbol, g.date, g.time, b.open, b.high, b.low, b.close, b.volume
    FROM grid g LEFT JOIN listed b ON b.symbol = g.symbol AND b.time = g.time
),
carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (
               PARTITION BY symbol, date ORDER BY time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
    FROM aligned
),
filled AS (
    SELECT symbol, date, time,
           coalesce(open, fclose) AS open, coalesce(high, fclose) AS high,
           coalesce(low, fclose) AS low, fclose AS close, coalesce(volume, 0.0) AS volume
    FROM carried
)
SELECT symbol, time, open, high, low, close, volume FROM filled
