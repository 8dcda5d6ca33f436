-- Selected rows ranked by spend per day, pages of 2 (DuckDB).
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
paged AS (SELECT *, (rank - 1) // 2 + 1 AS page FROM ranked)
SELECT date, CAST(rank AS BIGINT) AS rank, CAST(page AS BIGINT) AS page, campaign, campaign_id, zone, geo,
       impressions, clicks, conversions, money
FROM paged
