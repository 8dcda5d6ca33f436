-- Conversion records whose stripped order id is not an integer (DuckDB).
SELECT fetch_seq, network, adv_order_id, 'order id is not an integer' AS reason
FROM payout_records
WHERE NOT coalesce(regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
                   AND TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL, false)
