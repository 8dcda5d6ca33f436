-- Conversions table: latest record per integer id with payout and display amounts (DuckDB).
WITH current AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id FROM payout_records WHERE (CASE WHEN regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END ORDER BY fetch_seq DESC) = 1
)
SELECT id, network, adv_order_id, status, sale_amount, coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0)) AS payout,
       format('{:,.0f}', sale_amount) || ' VND' AS sale_amount_text, format('{:,.0f}', coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0))) || ' VND' AS payout_text, sub1, updated_at
FROM current
