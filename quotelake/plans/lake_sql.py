"""Reference SQL for the expected output of the `lake` jobs."""

from quotelake.plans.common_sql import NUMBER_PATTERN, OBJECT_CTES

FOLDER_LISTING = f"""
WITH {OBJECT_CTES}
SELECT folder, count(*) AS objects, CAST(sum(strlen(body)) AS BIGINT) AS body_bytes,
    count(*) - count(object_time) AS untimed, min(object_time) AS first_time, max(object_time) AS last_time
FROM objects GROUP BY folder
"""

OBJECT_TIMES = f"""
WITH {OBJECT_CTES}
SELECT object_key, folder, object_time, CAST(floor(epoch(modified_at)) AS BIGINT) - object_time AS landing_delay
FROM objects
"""

QUARANTINED_OBJECTS = f"""
WITH {OBJECT_CTES}
SELECT object_key,
    CASE WHEN folder NOT IN (SELECT symbol FROM watchlist) THEN 'unlisted'
        WHEN object_time IS NULL THEN 'bad_name' WHEN NOT readable THEN 'unreadable' END AS reason,
    strlen(body) AS body_bytes
FROM objects
WHERE folder NOT IN (SELECT symbol FROM watchlist) OR object_time IS NULL OR NOT readable
"""

FIELD_PROFILE = f"""
WITH {OBJECT_CTES},
entries AS (SELECT unnest(map_entries(CAST(doc AS MAP(VARCHAR, JSON)))) AS entry FROM objects WHERE readable),
fields AS (
    SELECT entry.key AS field, coalesce(json_type(entry.value), 'NULL') AS kind, entry.value ->> '$' AS spelling
    FROM entries
)
SELECT field, count(*) AS documents,
    count(*) FILTER (kind = 'NULL') AS nulls,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(*) FILTER (kind = 'VARCHAR' AND regexp_full_match(spelling, '{NUMBER_PATTERN}')) AS quoted_numbers,
    documents - nulls - numbers - quoted_numbers AS uncastable,
    (SELECT count(doc) FROM objects) - documents AS missing
FROM fields GROUP BY field
"""

# Omits the file count because it is implementation-dependent.
ARCHIVED_DAYS = """
SELECT CAST(modified_at AS DATE) AS landed_date, count(*) AS objects,
    count(DISTINCT split_part(object_key, '/', 1)) AS folders, CAST(sum(strlen(body)) AS BIGINT) AS body_bytes
FROM lake_objects GROUP BY 1
"""
