-- Per fetch day and kind: requests, symbols and outcomes (DuckDB JSON).
WITH objects AS (
    SELECT * FROM bar_payloads
    WHERE kind = 'history' AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
      AND json_type(payload::JSON, '$.t') = 'ARRAY'
),
sized AS (
    SELECT *, json_array_length(payload::JSON, '$.t') AS nt,
           CASE WHEN json_type(payload::JSON, '$.o') = 'ARRAY' THEN json_array_length(payload::JSON, '$.o') END AS no,
           CASE WHEN json_type(payload::JSON, '$.h') = 'ARRAY' THEN json_array_length(payload::JSON, '$.h') END AS nh,
           CASE WHEN json_type(payload::JSON, '$.l') = 'ARRAY' THEN json_array_length(payload::JSON, '$.l') END AS nl,
           CASE WHEN json_type(payload::JSON, '$.c') = 'ARRAY' THEN json_array_length(payload::JSON, '$.c') END AS nc,
           CASE WHEN json_type(payload::JSON, '$.v') = 'ARRAY' THEN json_array_length(payload::JSON, '$.v') END AS nv
    FROM objects
),
arrays_ok AS (SELECT * FROM sized WHERE nt = no AND nt = nh AND nt = nl AND nt = nc AND nt = nv),
array_rows AS (
    SELECT request_id, CAST(i AS INTEGER) AS pos, symbol,
           TRY_CAST(json_extract_string(payload, '$.t[' || i || ']') AS BIGINT) AS timestamp,
           CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.o[' || i || ']') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.o[' || i || ']') AS DOUBLE) END AS open,
           CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.h[' || i || ']') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.h[' || i || ']') AS DOUBLE) END AS high,
           CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.l[' || i || ']') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.l[' || i || ']') AS DOUBLE) END AS low,
           CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.c[' || i || ']') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.c[' || i || ']') AS DOUBLE) END AS close,
           CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '$.v[' || i || ']') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '$.v[' || i || ']') AS DOUBLE) END AS volume
    FROM arrays_ok, range(CAST(nt AS BIGINT)) r(i)
),
lists AS (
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
),
event_lists AS (
    SELECT * FROM bar_payloads
    WHERE kind = 'event' AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
),
event_rows AS (
    SELECT request_id, CAST(i AS INTEGER) AS pos, symbol,
           TRY_CAST(json_extract_string(payload, '$[' || i || '].time') AS BIGINT) AS timestamp,
           json_extract_string(payload, '$[' || i || '].text') AS event
    FROM event_lists, range(CAST(json_array_length(payload::JSON) AS BIGINT)) r(i)
),
decoded AS (
    SELECT request_id, count(*) AS n FROM (
        SELECT request_id FROM array_rows UNION ALL SELECT request_id FROM record_rows
        UNION ALL SELECT request_id FROM event_rows) GROUP BY request_id
),
manifest AS (
    SELECT p.request_id, p.symbol, p.kind, p.fetched_at,
           CASE WHEN p.payload IS NULL THEN 'failed'
                WHEN NOT json_valid(p.payload) THEN 'rejected'
                WHEN p.kind = 'history' AND p.request_id IN (SELECT request_id FROM sized WHERE NOT coalesce(nt = no AND nt = nh AND nt = nl AND nt = nc AND nt = nv, false)) THEN 'rejected'
                WHEN p.kind = 'history' AND p.request_id IN (SELECT request_id FROM timed WHERE ts IS NULL) THEN 'rejected'
                WHEN coalesce(d.n, 0) = 0 THEN 'empty'
                ELSE 'success' END AS status,
           d.n, p.error
    FROM bar_payloads p LEFT JOIN decoded d USING (request_id)
)
SELECT CAST(fetched_at AS DATE) AS day, kind, count(*) AS requests, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status IN ('failed', 'rejected')) AS failed,
       count(*) FILTER (WHERE status = 'empty') AS empty,
       CAST(sum(CASE WHEN status = 'success' THEN n ELSE 0 END) AS BIGINT) AS records
FROM manifest GROUP BY ALL
