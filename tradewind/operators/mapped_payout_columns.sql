-- Payout records projected by the declarative mapping (DuckDB).
SELECT fetch_seq, adv_order_id AS order_ref,
       coalesce(payout_pending, payout_expect, payout_approved, payout_rejected) AS payout,
       sub1 AS tag, 'none' AS channel, 'affiliate' AS source, CAST(1 AS INTEGER) AS version
FROM payout_records
