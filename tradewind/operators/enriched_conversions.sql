-- Conversion records with integer id, payout, display amounts and load time (DuckDB).
SELECT fetch_seq, CASE WHEN regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id, adv_order_id, sale_amount, format('{:,.0f}', sale_amount) || ' VND' AS sale_amount_text,
       coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0)) AS payout, format('{:,.0f}', coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0))) || ' VND' AS payout_text, '2025-04-01 06:00:00' AS updated_date
FROM payout_records
