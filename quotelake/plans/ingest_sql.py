"""Reference SQL for the expected output of the `ingest` jobs."""

from quotelake.plans.common_sql import (
    MESSAGE_CTES,
    OBJECT_CTES,
    QUOTE_FIELDS,
    decode_json_sql,
    is_json_object_sql,
)

# Omits the payload because its exact JSON serialization is unspecified.
PUBLISHED_FIELDS = f"""
SELECT poll_id, asked AS symbol, CAST(floor(epoch(polled_at)) AS BIGINT) AS fetched_at, c, t
FROM ({decode_json_sql("(SELECT * RENAME (symbol AS asked) FROM poll_responses)", "body")})
WHERE http_status < 400 AND readable
"""

POLL_FAILURE_RATES = f"""
SELECT symbol, CAST(polled_at AS DATE) AS poll_date, count(*) AS polls,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
    count(*) FILTER (http_status < 400 AND NOT {is_json_object_sql("body")}) AS unreadable,
    count(*) FILTER (http_status < 400 AND {is_json_object_sql("body")}) AS succeeded,
    1 - succeeded / polls AS failure_rate
FROM poll_responses GROUP BY 1, 2
"""

REPLAYED_QUOTES = (
    f"SELECT DISTINCT arrival_seq AS msg_offset, {QUOTE_FIELDS} FROM raw_quotes"
)

DECODED_MESSAGES = (
    f"WITH {MESSAGE_CTES} SELECT msg_offset, readable, {QUOTE_FIELDS} FROM messages"
)

LANDED_OBJECTS = (
    f"WITH {MESSAGE_CTES} SELECT object_key, msg_offset, c, payload AS body FROM landed"
)

LANDED_BODIES = f"SELECT * EXCLUDE (c) FROM ({LANDED_OBJECTS})"

RELANDED_OBJECTS = f"""
WITH {MESSAGE_CTES}, {OBJECT_CTES}
SELECT object_key, if(object_key IN (SELECT object_key FROM lake_objects), 'replaced', 'inserted') AS action,
    msg_offset, c
FROM landed
UNION ALL
SELECT object_key, 'kept', NULL, c FROM objects ANTI JOIN landed USING (object_key)
"""
