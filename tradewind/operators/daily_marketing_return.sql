-- Campaign spend and affiliate earnings per day (DuckDB).
WITH totals AS (
    WITH uniq AS (
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS date, nullif(regexp_extract(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '^([0-9]+)( |$)', 1), '') AS campaign_id, row_number() OVER (PARTITION BY id) AS rn FROM ad_stats
        ) WHERE rn = 1 AND date IS NOT NULL
    ),
    selected AS (SELECT * FROM uniq WHERE contains(lower(campaign), 'kestrel') AND campaign_id IS NOT NULL)
    SELECT date, 'Total' AS campaign, 'Total' AS campaign_id, 'Total' AS zone, 'Total' AS geo,
           CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(CAST(money AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS money
    FROM selected GROUP BY date
),
current AS (
    SELECT *, coalesce(nullif(payout_pending, 0), nullif(payout_expect, 0), nullif(payout_approved, 0), nullif(payout_rejected, 0)) AS payout
    FROM payout_records
    WHERE regexp_full_match(regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g'), '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(adv_order_id, '^\s+|\s+$', '', 'g') ORDER BY fetch_seq DESC) = 1
),
orders AS (
    SELECT CAST(order_time AS DATE) AS date, count(*) AS orders,
           coalesce(sum(payout) FILTER (WHERE status = 'approved'), 0.0) AS approved_payout,
           coalesce(sum(payout) FILTER (WHERE status = 'pending'), 0.0) AS pending_payout
    FROM current GROUP BY 1
)
SELECT date, coalesce(t.money, 0) AS spend, coalesce(orders, 0) AS orders, coalesce(approved_payout, 0.0) AS approved_payout,
       coalesce(pending_payout, 0.0) AS pending_payout,
       coalesce(approved_payout, 0.0) / nullif(CAST(coalesce(t.money, 0) AS DOUBLE), 0) AS payout_per_spend
FROM totals t FULL JOIN orders USING (date)
