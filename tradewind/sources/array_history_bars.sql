-- Bars decoded from parallel-array history bodies of equal-length arrays (DuckDB JSON).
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
)
SELECT * FROM array_rows
