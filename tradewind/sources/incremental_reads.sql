-- Records read by two runs on an empty state: full history first, then one data day (DuckDB).
SELECT DATE '2025-03-15' AS run, fetch_seq, adv_order_id, updated_at FROM payout_records
WHERE CAST(updated_at AS DATE) <= DATE '2025-03-14'
UNION ALL
SELECT DATE '2025-03-16', fetch_seq, adv_order_id, updated_at FROM payout_records
WHERE CAST(updated_at AS DATE) = DATE '2025-03-15'
