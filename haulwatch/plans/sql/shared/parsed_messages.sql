-- Each message with its JSON object and its event time, either of which can be null.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM telemetry_messages),
objects AS (
    SELECT *, CASE WHEN regexp_matches(text, '^\s*\{') THEN try_cast(text AS JSON) END AS payload
    FROM texts
)
SELECT *, CASE WHEN regexp_full_match(payload ->> 'timestamp',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
    THEN try_cast(regexp_replace(payload ->> 'timestamp', '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
    END AS event_time
FROM objects
