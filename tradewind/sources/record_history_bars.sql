-- Bars decoded from record-list history bodies whose every record has a time (DuckDB JSON).
WITH lists AS (
    SELECT * FROM bar_payloads
    WHERE kind = 'history' AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
),
elements AS (
    SELECT request_id, symbol, CAST(i AS INTEGER) AS pos, json_extract(payload, '$[' || i || ']') AS e
    FROM lists, range(CAST(json_array_length(payload::JSON) AS BIGINT)) r(i)
),
timed AS (
    SELECT *, coalesce(json_extract_string(e, '$.timestamp'), json_extract_string(e, '$.t')) AS ts
    FROM elements
),
record_rows AS (
    SELECT request_id, pos, symbol, TRY_CAST(ts AS BIGINT) AS timestamp,
           CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.open') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(e, '$.open') AS DOUBLE) END AS open,
           CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.high') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(e, '$.high') AS DOUBLE) END AS high,
           CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.low') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(e, '$.low') AS DOUBLE) END AS low,
           CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.close') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(e, '$.close') AS DOUBLE) END AS close,
           CASE WHEN isnan(TRY_CAST(json_extract_string(e, '$.volume') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(e, '$.volume') AS DOUBLE) END AS volume
    FROM timed
    WHERE request_id NOT IN (SELECT request_id FROM timed WHERE ts IS NULL)
)
SELECT * FROM record_rows
