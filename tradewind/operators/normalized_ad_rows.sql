-- Raw ad rows with parsed date, campaign id and the vendor id dropped (DuckDB).
SELECT CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END AS date, CASE WHEN (CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(day, '%d/%m/%Y') AS DATE) END) IS NULL THEN day END AS day, campaign, nullif(regexp_extract(regexp_replace(campaign, '^\s+|\s+$', '', 'g'), '^([0-9]+)( |$)', 1), '') AS campaign_id,
       zone, geo, impressions, clicks, conversions, money, cpm, cpc, cp, ctr
FROM ad_stats
