-- Delivery and spend per day and campaign id with cpm, cpc and ctr (DuckDB).
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS date, nullif(regexp_extract(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '^([0-9]+)( |$)', 1), '') AS campaign_id, row_number() OVER (PARTITION BY id) AS rn FROM ad_stats
    ) WHERE rn = 1 AND date IS NOT NULL
),
sums AS (
    SELECT date, campaign_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
           CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(CAST(money AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS money
    FROM uniq GROUP BY date, campaign_id
)
SELECT *, CASE WHEN impressions <> 0 THEN CAST(money AS DOUBLE) * 1000 / impressions END AS cpm,
       CASE WHEN clicks <> 0 THEN CAST(money AS DOUBLE) / clicks END AS cpc,
       CASE WHEN impressions <> 0 THEN clicks * 100.0 / impressions END AS ctr
FROM sums
