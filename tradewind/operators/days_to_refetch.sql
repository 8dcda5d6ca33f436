-- Ranges of traded days without a loaded price bar (DuckDB).
WITH tables AS (
    WITH gated AS (
        SELECT * FROM minute_bars m
        WHERE NOT EXISTS (SELECT 1 FROM minute_bars x
                          WHERE x.symbol = m.symbol AND x.run_date = m.run_date AND x.timestamp IS NULL)
    ),
    bars AS (
        SELECT symbol, timestamp, seq, make_timestamp((timestamp + 25200) * 1000000) AS time,
               CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
               CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
               CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
               CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
               CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
        FROM gated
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
    SELECT '1m' AS resolution, symbol, time, open, high, low, close, volume FROM filled
    UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '5m' AS resolution, symbol, date_trunc('day', time) + to_minutes(CAST(floor((hour(time) * 60 + minute(time)) / 5) * 5 AS BIGINT)) AS bucket_time,
               arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
               arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
        FROM filled GROUP BY ALL
        HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                        arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
    UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '30m' AS resolution, symbol, date_trunc('day', time) + to_minutes(CAST(floor((hour(time) * 60 + minute(time)) / 30) * 30 AS BIGINT)) AS bucket_time,
               arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
               arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
        FROM filled GROUP BY ALL
        HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                        arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
    UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '1d' AS resolution, symbol, date_trunc('day', time) AS bucket_time,
               arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
               arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
        FROM filled GROUP BY ALL
        HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                        arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
),
loaded AS (SELECT DISTINCT symbol, CAST(time AS DATE) AS date FROM tables WHERE resolution = '1d'),
traded AS (
    SELECT DISTINCT symbol, CAST(time AS DATE) AS date FROM daily_bars
    WHERE close IS NOT NULL AND NOT isnan(close) AND symbol IN (SELECT symbol FROM listings WHERE market_type = 'base_stock')
      AND CAST(time AS DATE) BETWEEN (SELECT min(date) FROM loaded) AND (SELECT max(date) FROM loaded)
),
rejected AS (
    SELECT DISTINCT symbol, CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS date FROM minute_bars
    WHERE (symbol, run_date) IN (SELECT (symbol, run_date) FROM minute_bars WHERE timestamp IS NULL)
),
missing AS (
    SELECT *, (SELECT count(*) FROM traded u JOIN loaded l USING (symbol, date) WHERE u.symbol = t.symbol AND u.date < t.date) AS part
    FROM traded t WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.symbol = t.symbol AND l.date = t.date)
)
SELECT m.symbol, min(m.date) AS from_date, max(m.date) AS to_date, count(*) AS days, count(r.date) AS rejected_days
FROM missing m LEFT JOIN rejected r ON r.symbol = m.symbol AND r.date = m.date GROUP BY m.symbol, m.part
