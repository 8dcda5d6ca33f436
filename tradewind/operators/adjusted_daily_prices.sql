-- Current daily bars with raw and back-adjusted OHLC (DuckDB).
WITH current AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY inserted_at DESC) = 1
),
priced AS (
    SELECT *, coalesce(adjust_price, (ref_price - cash_amount + issue_price * issue_rate)
                                     / nullif(1 + bonus_rate + issue_rate, 0)) AS ap
    FROM current
),
rated AS (
    SELECT symbol, ex_date, ap AS adjust_price,
           coalesce(adjust_rate, CASE WHEN ref_price <> 0 THEN ap / ref_price END) AS adjust_rate
    FROM priced
),
valid AS (SELECT * FROM rated WHERE adjust_rate > 0),
intervals AS (
    SELECT symbol, ex_date,
           coalesce(lag(ex_date) OVER (PARTITION BY symbol ORDER BY ex_date), DATE '1970-01-01') AS min_date,
           CAST(ex_date - INTERVAL 1 DAY AS DATE) AS max_date,
           adjust_rate AS base_adjust_rate,
           product(adjust_rate) OVER (PARTITION BY symbol ORDER BY ex_date DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adjust_cum_rate
    FROM valid
),
daily AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY version DESC) = 1
),
adjusted AS (
    SELECT d.symbol, d.time, d.open, d.high, d.low, d.close, d.volume,
           coalesce((SELECT i.adjust_cum_rate FROM intervals i
                     WHERE i.symbol = d.symbol AND CAST(d.time AS DATE) BETWEEN i.min_date AND i.max_date), 1.0) AS factor
    FROM daily d
)
SELECT symbol, time, open, open * factor AS adjusted_open, high, high * factor AS adjusted_high,
       low, low * factor AS adjusted_low, close, close * factor AS adjusted_close, volume
FROM adjusted
