-- Event rows decoded from event bodies, local time added (DuckDB JSON).
WITH event_lists AS (
    SELECT * FROM bar_payloads
    WHERE kind = 'event' AND json_valid(payload) AND json_type(payload::JSON) = 'ARRAY'
),
event_rows AS (
    SELECT request_id, CAST(i AS INTEGER) AS pos, symbol,
           TRY_CAST(json_extract_string(payload, '$[' || i || '].time') AS BIGINT) AS timestamp,
           json_extract_string(payload, '$[' || i || '].text') AS event
    FROM event_lists, range(CAST(json_array_length(payload::JSON) AS BIGINT)) r(i)
)
SELECT request_id, pos, symbol, timestamp, make_timestamp((timestamp + 25200) * 1000000) AS datetime, event
FROM event_rows
