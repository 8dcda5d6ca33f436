-- Bar tables from raw 1-minute responses: the bar fetched last counts for each minute (DuckDB).
WITH decoded AS (
    WITH bar_payloads AS (SELECT * FROM main.bar_payloads WHERE lower(resolution) = '1m'),
    objects AS (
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
    rows AS (SELECT * FROM array_rows UNION ALL SELECT * FROM record_rows)
    SELECT request_id, pos, symbol, timestamp, make_timestamp((timestamp + 25200) * 1000000) AS datetime,
           open, high, low, close, volume, CAST(make_timestamp((timestamp + 25200) * 1000000) AS DATE) AS date
    FROM rows
),
usable AS (
    SELECT n.*, p.fetched_at FROM decoded n JOIN main.bar_payloads p USING (request_id)
    WHERE request_id NOT IN (SELECT request_id FROM decoded WHERE timestamp IS NULL)
),
minute_bars AS (
    SELECT 0 AS seq, symbol, timestamp, open, high, low, close, volume, DATE '2025-01-01' AS run_date FROM usable
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
),
gated AS (
    SELECT * FROM minute_bars m
    WHERE NOT EXISTS (SELECT 1 FROM minute_bars x
                      WHERE x.symbol = m.symbol AND x.run_date = m.run_date AND x.timestamp IS NULL)
),
bars AS (
    SELECT symbol, timestamp, seq, make_timestamp((timestamp + 25200) * 1000000) AS time,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM gated
    WHERE timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) = 1
),
listed AS (
    SELECT b.*, CAST(b.time AS DATE) AS date, l.exchange AS exchange
    FROM bars b JOIN listings l USING (symbol)
),
sessions(exchange, s, e) AS (
    VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
           ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
           ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870), ('hnx_derivative', 885, 885),
           ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
),
days AS (SELECT DISTINCT symbol, date, exchange FROM listed),
grid AS (
    SELECT d.symbol, d.date, CAST(d.date AS TIMESTAMP) + to_minutes(CAST(g.m AS BIGINT)) AS time
    FROM days d JOIN sessions s USING (exchange), generate_series(s.s, s.e) AS g(m)
),
aligned AS (
    SELECT g.symbol, g.date, g.time, b.open, b.high, b.low, b.close, b.volume
    FROM grid g LEFT JOIN listed b ON b.symbol = g.symbol AND b.time = g.time
),
carried AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (
               PARTITION BY symbol, date ORDER BY time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
    FROM aligned
),
filled AS (
    SELECT symbol, date, time,
           coalesce(open, fclose) AS open, coalesce(high, fclose) AS high,
           coalesce(low, fclose) AS low, fclose AS close, coalesce(volume, 0.0) AS volume
    FROM carried
)
SELECT '1m' AS resolution, symbol, time, open, high, low, close, volume FROM filled
UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '5m' AS resolution, symbol, date_trunc('day', time) + to_minutes(CAST(floor((hour(time) * 60 + minute(time)) / 5) * 5 AS BIGINT)) AS bucket_time,
           arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
    FROM filled GROUP BY ALL
    HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                    arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '30m' AS resolution, symbol, date_trunc('day', time) + to_minutes(CAST(floor((hour(time) * 60 + minute(time)) / 30) * 30 AS BIGINT)) AS bucket_time,
           arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
    FROM filled GROUP BY ALL
    HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                    arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
UNION ALL SELECT resolution, symbol, bucket_time, open, high, low, close, volume FROM (SELECT '1d' AS resolution, symbol, date_trunc('day', time) AS bucket_time,
           arg_min(open, time) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, time) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0.0) AS volume
    FROM filled GROUP BY ALL
    HAVING coalesce(arg_min(open, time) FILTER (WHERE open IS NOT NULL), max(high), min(low),
                    arg_max(close, time) FILTER (WHERE close IS NOT NULL)) IS NOT NULL)
