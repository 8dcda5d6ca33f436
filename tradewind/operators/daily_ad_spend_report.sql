-- Kept top-spend rows (pages of 100, 99% coverage) plus a Total row per day (DuckDB).
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS date, nullif(regexp_extract(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '^([0-9]+)( |$)', 1), '') AS campaign_id, row_number() OVER (PARTITION BY id) AS rn FROM ad_stats
    ) WHERE rn = 1 AND date IS NOT NULL
),
selected AS (SELECT * FROM uniq WHERE contains(lower(campaign), 'kestrel') AND campaign_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY money DESC, campaign, zone, geo NULLS LAST,
                                 impressions DESC, clicks DESC, conversions DESC, id) AS rank
    FROM selected
),
paged AS (SELECT *, (rank - 1) // 100 + 1 AS page FROM ranked),
running AS (
    SELECT *, CAST(money AS DECIMAL(18,4)) AS m,
           sum(CAST(money AS DECIMAL(18,4))) OVER (PARTITION BY date) AS total,
           sum(CAST(money AS DECIMAL(18,4))) OVER (PARTITION BY date ORDER BY rank
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           count(*) OVER (PARTITION BY date) AS n
    FROM paged
),
stops AS (
    SELECT date, min(page) AS stop_page FROM running
    WHERE ((rank % 100 = 0 OR rank = n) AND total > 0 AND cum >= 0.99 * total)
       OR ((rank - 1) % 100 = 0 AND m <= 0)
       OR rank = n
    GROUP BY date
),
kept AS (SELECT r.*, r.page <= s.stop_page AS is_kept FROM running r JOIN stops s USING (date))
SELECT date, campaign, campaign_id, zone, geo, impressions, clicks, conversions,
       CAST(money AS DECIMAL(18,4)) AS money, cpm, cpc, cp, ctr
FROM kept WHERE is_kept
UNION ALL
SELECT date, 'Total', 'Total', 'Total', 'Total', CAST(sum(impressions) AS BIGINT), CAST(sum(clicks) AS BIGINT),
       CAST(sum(conversions) AS BIGINT), CAST(sum(CAST(money AS DECIMAL(18,4))) AS DECIMAL(18,4)),
       NULL, NULL, NULL, NULL
FROM selected GROUP BY date
