-- Third Thursday of every month holding a daily bar (DuckDB).
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', time) AS DATE) AS m FROM daily_bars)
SELECT m AS month, CAST((m - INTERVAL 1 DAY + INTERVAL ((4 - dayofweek(m - INTERVAL 1 DAY) + 6) % 7 + 1) DAY + INTERVAL 14 DAY) AS DATE) AS expiry FROM months
