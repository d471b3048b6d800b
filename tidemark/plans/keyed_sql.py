"""Reference SQL for the keyed-table jobs, for checking them on DuckDB."""

# Requests with their normalised op and the first rule they break.
CLASSIFIED_REQUESTS = """
SELECT *,
       CASE WHEN kind IS NULL THEN 'bad_op'
            WHEN id IS NOT NULL AND (id < -2147483648 OR id > 2147483647) THEN 'id_out_of_range'
            WHEN kind IN ('insert', 'get_or_create') AND val IS NOT NULL AND length(val) > 10
                 AND rtrim(substr(val, 11), ' ') <> '' THEN 'val_too_long' END AS reason
FROM (SELECT *, CASE WHEN lower(trim(op, ' ')) IN ('insert', 'get_or_create', 'delete')
                     THEN lower(trim(op, ' ')) END AS kind FROM key_requests)
"""

VALID_REQUESTS = f"""
SELECT request_id, kind, CAST(id AS INTEGER) AS id,
       CASE WHEN kind = 'delete' THEN NULL WHEN length(val) > 10 THEN substr(val, 1, 10) ELSE val END AS val,
       requested_at
FROM ({CLASSIFIED_REQUESTS}) WHERE reason IS NULL
"""

CONFORM_TYPES = """
SELECT request_id, CAST(id AS INTEGER) AS id, CASE WHEN length(val) > 10 THEN substr(val, 1, 10) ELSE val END AS val
FROM key_requests
WHERE (id IS NULL OR id BETWEEN -2147483648 AND 2147483647)
  AND (val IS NULL OR length(val) <= 10 OR rtrim(substr(val, 11), ' ') = '')
"""

KEY_REQUEST_REJECTS = f"SELECT request_id, op, id, val, reason FROM ({CLASSIFIED_REQUESTS}) WHERE reason IS NOT NULL"

INSERT_ROWS = f"""
SELECT id, val FROM keyed_rows
UNION ALL SELECT id, val FROM ({VALID_REQUESTS}) WHERE kind = 'insert'
"""

DELETE_BY_KEY = f"""
SELECT id, val FROM keyed_rows k
WHERE k.id IS NULL OR k.id NOT IN (SELECT id FROM ({VALID_REQUESTS}) WHERE kind = 'delete' AND id IS NOT NULL)
"""

GET_OR_CREATE = f"""
WITH g AS (SELECT * FROM ({VALID_REQUESTS}) WHERE kind = 'get_or_create'),
firsts AS (SELECT id, val, row_number() OVER (PARTITION BY id ORDER BY requested_at, request_id) AS rn
           FROM g WHERE id IS NOT NULL)
SELECT id, val, false AS created FROM keyed_rows
UNION ALL
SELECT id, val, true FROM firsts WHERE rn = 1 AND id NOT IN (SELECT id FROM keyed_rows WHERE id IS NOT NULL)
UNION ALL
SELECT id, val, true FROM g WHERE id IS NULL
"""

UPDATE_WHERE = """
SELECT id, CASE WHEN id IS NOT NULL AND id % 3 = 0 THEN 'UPDATED' ELSE val END AS val FROM keyed_rows
"""

LOOKUP_BY_KEY = """
SELECT id, val FROM keyed_rows WHERE CAST(id AS BIGINT) IN (SELECT id FROM key_requests WHERE id IS NOT NULL)
"""

FIRST_MATCH = """
SELECT id, request_id, op, val FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at, request_id) AS rn
  FROM key_requests WHERE id IS NOT NULL) WHERE rn = 1
"""

KEYED_DUPLICATE_IDS = """
SELECT id, count(*) AS row_count, count(DISTINCT val) AS distinct_vals FROM keyed_rows
WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

TABLE_SCAN = "SELECT id, val FROM keyed_rows"
