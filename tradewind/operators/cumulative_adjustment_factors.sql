-- Product of this and all later valid rates per symbol (DuckDB).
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
)
SELECT symbol, ex_date, adjust_cum_rate AS factor FROM intervals
