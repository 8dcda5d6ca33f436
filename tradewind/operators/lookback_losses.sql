-- Orders whose last revision came more than 90 days after the order (DuckDB).
WITH records AS (
    SELECT *, TRY_CAST(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS id,
           coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0)) AS payout
    FROM payout_records
    WHERE regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
),
final AS (SELECT * FROM records WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1),
loaded AS (
    SELECT * FROM records WHERE updated_at <= order_time + INTERVAL 90 DAY
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_seq DESC) = 1
)
SELECT f.network, CAST(date_trunc('month', f.order_time) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE f.fetch_seq IS DISTINCT FROM l.fetch_seq) AS missed,
       count(*) FILTER (WHERE f.fetch_seq IS DISTINCT FROM l.fetch_seq AND f.status IS DISTINCT FROM l.status) AS status_wrong,
       coalesce(sum(f.payout), 0.0) AS final_payout, coalesce(sum(l.payout), 0.0) AS loaded_payout
FROM final f LEFT JOIN loaded l USING (id) GROUP BY 1, 2
