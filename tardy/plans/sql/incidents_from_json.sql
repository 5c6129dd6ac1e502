-- Typed incidents decoded from JSON payloads: eventTime is epoch milliseconds
-- (a UTC instant) and delay is minutes; a JSON null or a missing key is null.
SELECT record_id,
       make_timestamp(CAST(json_extract(payload, '$.eventTime') AS BIGINT) * 1000) AS event_time,
       CAST(json_extract(payload, '$.delay') AS DOUBLE) AS delay_minutes,
       json_extract_string(payload, '$.boro') AS area,
       json_extract_string(payload, '$.reason') AS reason,
       json_extract_string(payload, '$.companyName') AS company
FROM json_incidents
