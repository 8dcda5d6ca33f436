-- The four listed index-futures contracts on each daily-bar date (DuckDB).
WITH dates AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM daily_bars),
firsts AS (SELECT date, CAST(date_trunc('month', date) AS DATE) AS m FROM dates),
m1s AS (SELECT date, CASE WHEN date <= CAST((m - INTERVAL 1 DAY + INTERVAL ((4 - dayofweek(m - INTERVAL 1 DAY) + 6) % 7 + 1) DAY + INTERVAL 14 DAY) AS DATE) THEN m ELSE CAST(m + INTERVAL 1 MONTH AS DATE) END AS m1 FROM firsts),
m2s AS (SELECT date, m1, CAST(m1 + INTERVAL 1 MONTH AS DATE) AS m2 FROM m1s),
q1s AS (SELECT date, m1, m2, CAST(m2 + to_months(CAST(3 - month(m2) % 3 AS INTEGER)) AS DATE) AS q1 FROM m2s),
cal AS (
    SELECT date, unnest(['VN30F1M', 'VN30F2M', 'VN30F1Q', 'VN30F2Q']) AS alias,
           unnest([m1, m2, q1, CAST(q1 + INTERVAL 3 MONTH AS DATE)]) AS due_month
    FROM q1s
),
coded AS (
    SELECT date, alias, due_month,
           '41I1' || substr('ABCDEFGHJKLMNPQRSTVWX', CAST(((year(due_month) - 2020) % 21 + 21) % 21 + 1 AS INTEGER), 1)
                  || upper(format('{:X}', month(due_month))) || '000' AS code
    FROM cal
)
SELECT * FROM coded
