-- One Total row per day over all selected rows (DuckDB).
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
