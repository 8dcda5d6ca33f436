-- Current orders per network, status and order month with totals (DuckDB).
WITH keyed AS (SELECT *, regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS k FROM payout_records WHERE regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+')),
current AS (
    SELECT *, coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0)) AS payout FROM keyed
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY fetch_seq DESC) = 1
)
SELECT network, status, CAST(date_trunc('month', order_time) AS DATE) AS month, count(*) AS orders,
       sum(sale_amount) AS sale_amount, sum(payout) AS payout, count(*) FILTER (WHERE payout IS NULL) AS unpaid
FROM current GROUP BY ALL
