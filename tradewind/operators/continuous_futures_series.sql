-- Bars of the contract that each futures alias stands for on each date (DuckDB).
WITH tables AS (
    WITH runs AS (SELECT DISTINCT run_date FROM minute_bars),
    months AS (
        SELECT run_date,
               CASE WHEN run_date <= (date_trunc('month', run_date) - INTERVAL 1 DAY
                                       + INTERVAL ((4 - dayofweek(date_trunc('month', run_date) - INTERVAL 1 DAY) + 6) % 7 + 1) DAY
                                       + INTERVAL 14 DAY)
                    THEN date_trunc('month', run_date) ELSE date_trunc('month', run_date) + INTERVAL 1 MONTH END AS m1
        FROM runs
    ),
    due AS (
        SELECT run_date, m1, m1 + INTERVAL 1 MONTH AS m2 FROM months
    ),
    quarters AS (
        SELECT run_date, m1, m2, m2 + to_months(CAST(3 - month(m2) % 3 AS INTEGER)) AS q1 FROM due
    ),
    cal AS (
        SELECT run_date, unnest(['VN30F1M', 'VN30F2M', 'VN30F1Q', 'VN30F2Q']) AS alias,
               unnest([m1, m2, q1, q1 + INTERVAL 3 MONTH]) AS due_month
        FROM quarters
    ),
    codes AS (
        SELECT DISTINCT run_date,
               '41I1' || substr('ABCDEFGHJKLMNPQRSTVWX', CAST(((year(due_month) - 2020) % 21 + 21) % 21 + 1 AS INTEGER), 1)
                      || upper(format('{:X}', month(due_month))) || '000' AS symbol
        FROM cal WHERE alias IN (SELECT symbol FROM listings WHERE market_type = 'derivative')
    ),
    wanted AS (SELECT m.* FROM minute_bars m JOIN codes c USING (symbol, run_date)),
    gated AS (
        SELECT * FROM wanted w
        WHERE NOT EXISTS (SELECT 1 FROM wanted x WHERE x.symbol = w.symbol AND x.run_date = w.run_date AND x.timestamp IS NULL)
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
        SELECT b.*, CAST(b.time AS DATE) AS date, 'hnx_derivative' AS exchange
        FROM bars b 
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
dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM tables),
fronts AS (
    SELECT date, date_trunc('month', date) AS month,
           (SELECT min(CAST(d AS DATE)) FROM generate_series(date_trunc('month', date), date_trunc('month', date) + INTERVAL 6 DAY, INTERVAL 1 DAY) t(d)
            WHERE dayofweek(d) = 4) + 14 AS expiry
    FROM dates
),
months AS (
    SELECT date, CASE WHEN date <= expiry THEN month ELSE month + INTERVAL 1 MONTH END AS m1 FROM fronts
),
due AS (
    SELECT date, unnest(['VN30F1M', 'VN30F2M', 'VN30F1Q', 'VN30F2Q']) AS alias,
           unnest([m1, m1 + INTERVAL 1 MONTH,
                   m1 + INTERVAL 1 MONTH + to_months(CAST(3 - month(m1 + INTERVAL 1 MONTH) % 3 AS INTEGER)),
                   m1 + INTERVAL 4 MONTH + to_months(CAST(3 - month(m1 + INTERVAL 1 MONTH) % 3 AS INTEGER))]) AS month
    FROM months
),
calendar AS (
    SELECT date, alias, '41I1' || substr('ABCDEFGHJKLMNPQRSTVWX', CAST((year(month) - 2020) % 21 + 1 AS INTEGER), 1)
                        || format('{:X}', month(month)) || '000' AS contract
    FROM due WHERE alias IN (SELECT symbol FROM listings WHERE market_type = 'derivative')
),
series AS (
    SELECT t.resolution, c.alias, t.time, c.contract, t.open, t.high, t.low, t.close, t.volume, c.date
    FROM tables t JOIN calendar c ON c.contract = t.symbol AND c.date = CAST(t.time AS DATE)
),
days AS (
    SELECT resolution, alias, date, contract,
           coalesce(lag(contract) OVER (PARTITION BY resolution, alias ORDER BY date) <> contract, false) AS rolled
    FROM (SELECT DISTINCT resolution, alias, date, contract FROM series)
)
SELECT s.resolution, s.alias, s.time, s.contract, s.open, s.high, s.low, s.close, s.volume, d.rolled
FROM series s JOIN days d USING (resolution, alias, date)
