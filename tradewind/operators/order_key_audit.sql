-- Records against distinct order ids per network (DuckDB).
SELECT network, count(*) AS records, count(DISTINCT adv_order_id) AS distinct_ids,
       count(*) - count(DISTINCT adv_order_id) AS repeated
FROM payout_records GROUP BY network
