-- Fetch ranges per run date and source under the daily load policies (DuckDB).
WITH runs AS (SELECT DISTINCT run_date FROM minute_bars),
policies(source, back_from, back_to, floor) AS (
    VALUES ('market', 1, 0, NULL::DATE), ('ads', 1, 1, NULL), ('ads_first', 14, 1, NULL),
           ('conversions_a', 1, 1, NULL), ('orders_b', 90, 0, NULL), ('payouts_c', 91, 1, DATE '2026-04-01')
)
SELECT r.run_date, p.source,
       CAST(CASE WHEN p.floor IS NULL THEN r.run_date - p.back_from
                 ELSE greatest(r.run_date - p.back_from, p.floor) END AS DATE) AS from_date,
       CAST(r.run_date - p.back_to AS DATE) AS to_date
FROM runs r CROSS JOIN policies p
