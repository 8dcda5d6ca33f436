-- Resolved adjust price and rate of each current action; valid when the rate is positive (DuckDB).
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
)
SELECT symbol, ex_date, adjust_price, adjust_rate, coalesce(adjust_rate > 0, false) AS valid FROM rated
