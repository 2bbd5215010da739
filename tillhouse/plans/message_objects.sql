-- Every message, with its payload as JSON if that is a well-formed UTF-8 object.
WITH texts AS (SELECT *, decode(payload, 'replace') AS body FROM order_messages)
SELECT * REPLACE (
    CASE WHEN encode(body) = payload AND json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN body END AS body)
FROM texts
