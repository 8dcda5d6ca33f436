-- Per day, integer ids of keyword campaigns (DuckDB).
WITH uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS date, nullif(regexp_extract(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '^([0-9]+)( |$)', 1), '') AS campaign_id, row_number() OVER (PARTITION BY id) AS rn FROM ad_stats
    ) WHERE rn = 1 AND date IS NOT NULL
),
selected AS (SELECT * FROM uniq WHERE contains(lower(campaign), 'kestrel') AND campaign_id IS NOT NULL)
SELECT DISTINCT date, CAST(campaign_id AS BIGINT) AS campaign_id FROM selected
