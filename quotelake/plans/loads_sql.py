"""Reference SQL for the expected output of the `loads` jobs."""

from quotelake.plans.common_sql import OBJECT_CTES, QUOTE_FIELDS

NEW_OBJECT_COUNTS = f"""
WITH {OBJECT_CTES}
SELECT w.symbol, count(object_key) AS new_objects, coalesce(max(object_time), max(last_ts), 0) AS high_water,
    (SELECT count(*) FROM new_objects) AS total_new_objects, EXISTS (FROM new_objects) AS run_models
FROM watchlist AS w LEFT JOIN load_cursors USING (symbol) LEFT JOIN new_objects AS n ON n.folder = w.symbol
GROUP BY w.symbol
"""

LOADED_ROWS = f"WITH {OBJECT_CTES} SELECT object_key, {QUOTE_FIELDS} FROM new_objects WHERE readable"

NEW_BUCKET_OBJECTS = f"""
WITH {OBJECT_CTES}
SELECT w.symbol, object_key, object_time, strlen(body) AS body_bytes, readable AS loaded, c, t,
    if(bool_or(readable) OVER own, max(object_time) OVER own, last_ts) AS cursor_after
FROM watchlist AS w LEFT JOIN load_cursors USING (symbol) JOIN objects ON starts_with(object_key, w.symbol || '/')
WHERE object_time > coalesce(last_ts, 0) WINDOW own AS (PARTITION BY w.symbol)
"""

ADVANCED_CURSORS = f"""
WITH {OBJECT_CTES},
marks AS (SELECT folder AS symbol, max(object_time) AS mark FROM new_objects GROUP BY folder HAVING bool_or(readable))
SELECT symbol, k.last_ts AS old_last_ts, coalesce(mark, k.last_ts) AS last_ts,
    CASE WHEN mark IS NULL THEN 'unchanged' WHEN k.last_ts IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM load_cursors AS k FULL JOIN marks USING (symbol)
"""


def _load_run_ctes(run_id: int, modified_before: str) -> str:
    return f"""
fresh_{run_id} AS (
    SELECT object_key, folder, object_time, readable, {run_id} AS load_run
    FROM objects JOIN cursors_{run_id - 1} USING (folder)
    WHERE modified_at < TIMESTAMPTZ '{modified_before}' AND object_time > mark
),
cursors_{run_id} AS (
    SELECT folder, if(bool_or(readable), max(object_time), max(mark)) AS mark
    FROM cursors_{run_id - 1} LEFT JOIN fresh_{run_id} USING (folder) GROUP BY folder
)"""


OBJECTS_BY_LOAD_RUN = f"""
WITH {OBJECT_CTES},
cursors_0 AS (
    SELECT symbol AS folder, coalesce(last_ts, 0) AS mark FROM watchlist LEFT JOIN load_cursors USING (symbol)
),
{_load_run_ctes(1, "2025-03-08")}, {_load_run_ctes(2, "2025-03-12")}, {_load_run_ctes(3, "infinity")}
SELECT object_key, folder AS symbol, object_time, load_run
FROM (FROM fresh_1 UNION ALL FROM fresh_2 UNION ALL FROM fresh_3) WHERE readable
"""

MISSED_OBJECTS = f"""
WITH {OBJECT_CTES}
SELECT object_key, x.symbol, fetched_at, t, c
FROM objects AS x JOIN watchlist AS w ON w.symbol = folder JOIN load_cursors AS k ON k.symbol = folder
WHERE readable AND object_time <= last_ts AND NOT EXISTS (
    FROM raw_quotes AS r
    WHERE r.symbol IS NOT DISTINCT FROM x.symbol AND r.fetched_at IS NOT DISTINCT FROM x.fetched_at
        AND r.t IS NOT DISTINCT FROM x.t
)
"""
