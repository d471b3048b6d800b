"""Reference SQL for the price-history jobs, for checking them on DuckDB.

Each constant is a standalone query over views named after the input
tables (``price_history``, ``price_changes``, ``price_probes``,
``keyed_rows``). They state the results by plain window functions and
joins and serve only as test oracles.
"""

OPEN = "TIMESTAMP '2999-12-31 23:59:59'"

# The whole change log as a type 2 history.
PRICE_HISTORY_BUILD = f"""
SELECT change_id, name, price, ts + INTERVAL 1 SECOND AS start_dt,
       CASE WHEN name IS NULL THEN {OPEN}
            ELSE coalesce(lead(ts) OVER (PARTITION BY name ORDER BY ts, change_id), {OPEN}) END AS end_dt
FROM (SELECT DISTINCT change_id, name, price, ts FROM price_changes)
"""

# Stored history with the change log applied (H).
MAINTAINED_HISTORY = f"""
SELECT CAST(NULL AS BIGINT) AS change_id, h.name, h.price, h.start_dt,
       CASE WHEN h.end_dt = {OPEN} AND f.first_ts IS NOT NULL THEN f.first_ts ELSE h.end_dt END AS end_dt
FROM price_history h
LEFT JOIN (SELECT name, min(ts) AS first_ts FROM price_changes WHERE name IS NOT NULL GROUP BY name) f
  ON h.name = f.name
UNION ALL
{PRICE_HISTORY_BUILD}
"""

PRICE_HISTORY_LISTING = f"""
SELECT name, price,
       CASE WHEN start_dt IS NULL THEN NULL
            ELSE strftime(start_dt, '%Y-%m-%d %H:%M:%S') ||
                 CASE WHEN microsecond(start_dt) % 1000000 = 0 THEN ''
                      ELSE '.' || rtrim(lpad(CAST(microsecond(start_dt) % 1000000 AS VARCHAR), 6, '0'), '0') END END AS start_dt,
       CASE WHEN end_dt IS NULL THEN NULL
            ELSE strftime(end_dt, '%Y-%m-%d %H:%M:%S') ||
                 CASE WHEN microsecond(end_dt) % 1000000 = 0 THEN ''
                      ELSE '.' || rtrim(lpad(CAST(microsecond(end_dt) % 1000000 AS VARCHAR), 6, '0'), '0') END END AS end_dt
FROM ({MAINTAINED_HISTORY})
"""

PRICES_AS_OF = f"""
SELECT name, price FROM ({MAINTAINED_HISTORY})
WHERE TIMESTAMP '2025-02-14 12:00:00' BETWEEN start_dt AND end_dt
"""

PRICES_CURRENT = f"SELECT name, price FROM ({MAINTAINED_HISTORY}) WHERE end_dt = {OPEN}"

PRICES_DURING_PERIOD = f"""
SELECT * FROM ({MAINTAINED_HISTORY})
WHERE start_dt <= TIMESTAMP '2025-02-28 23:59:59.999999' AND end_dt >= TIMESTAMP '2025-02-01 00:00:00'
  AND start_dt <= end_dt
"""

SCD2_CLOSE = f"""
SELECT h.name, h.price, h.start_dt, f.first_ts AS end_dt
FROM price_history h
JOIN (SELECT name, min(ts) AS first_ts FROM price_changes WHERE name IS NOT NULL GROUP BY name) f ON h.name = f.name
WHERE h.end_dt = {OPEN}
"""

SCD2_OPEN = f"""
SELECT change_id, name, price, ts + INTERVAL 1 SECOND AS start_dt, {OPEN} AS end_dt
FROM (SELECT DISTINCT change_id, name, price, ts FROM price_changes)
"""

DAILY_SNAPSHOTS = f"""
SELECT d.at, h.change_id, h.name, h.price
FROM (SELECT CAST(range AS TIMESTAMP) AS at
      FROM range(TIMESTAMP '2025-01-06', TIMESTAMP '2025-04-02', INTERVAL 1 DAY)) d
JOIN ({MAINTAINED_HISTORY}) h ON d.at BETWEEN h.start_dt AND h.end_dt
"""

PROBE_ANSWERS = f"""
SELECT p.probe_id, h.change_id, h.price, h.start_dt, h.end_dt
FROM price_probes p JOIN ({MAINTAINED_HISTORY}) h
  ON p.name = h.name AND p.at BETWEEN h.start_dt AND h.end_dt
"""

# Per probe, the valid version with the latest start, then greatest change_id.
PRICE_LATEST_ANSWER = f"""
SELECT probe_id, change_id, price, start_dt, end_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id
    ORDER BY start_dt DESC, change_id DESC NULLS LAST, price DESC NULLS LAST, end_dt DESC) AS rn
  FROM ({PROBE_ANSWERS}))
WHERE rn = 1
"""

PRICE_PROBE_MISSES = f"""
SELECT p.probe_id, p.name, p.at FROM price_probes p
WHERE NOT EXISTS (SELECT 1 FROM ({MAINTAINED_HISTORY}) h
                  WHERE p.name = h.name AND p.at BETWEEN h.start_dt AND h.end_dt)
"""

PRICE_HISTORY_OF_NAMES = f"""
SELECT * FROM ({MAINTAINED_HISTORY}) h
WHERE h.name IN (SELECT name FROM price_probes WHERE name IS NOT NULL)
"""

PRICE_DIFF_BETWEEN_INSTANTS = f"""
WITH h AS ({MAINTAINED_HISTORY}),
a AS (SELECT name, count(*) AS n, any_value(price) AS p FROM h
      WHERE TIMESTAMP '2025-01-31 00:00:00' BETWEEN start_dt AND end_dt AND name IS NOT NULL GROUP BY name),
b AS (SELECT name, count(*) AS n, any_value(price) AS p FROM h
      WHERE TIMESTAMP '2025-03-01 00:00:00' BETWEEN start_dt AND end_dt AND name IS NOT NULL GROUP BY name)
SELECT a.name, a.p AS price_t1, b.p AS price_t2 FROM a JOIN b ON a.name = b.name
WHERE a.n = 1 AND b.n = 1 AND a.p IS DISTINCT FROM b.p
"""

HISTORY_OPEN_CONFLICTS = f"""
SELECT name, count(*) AS open_count FROM price_history
WHERE end_dt = {OPEN} AND name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""

HISTORY_KEYS_WITHOUT_OPEN = f"""
SELECT name, count(*) AS version_count, max(end_dt) AS last_end_dt FROM price_history
WHERE name IS NOT NULL GROUP BY name HAVING count(*) FILTER (WHERE end_dt = {OPEN}) = 0
"""

HISTORY_INVERTED_VERSIONS = f"SELECT * FROM ({MAINTAINED_HISTORY}) WHERE start_dt > end_dt"

HISTORY_OVERLAPS = f"""
WITH v AS (SELECT row_number() OVER () AS rid, * FROM ({MAINTAINED_HISTORY})
           WHERE name IS NOT NULL AND start_dt IS NOT NULL AND end_dt IS NOT NULL AND start_dt <= end_dt)
SELECT a.name, count(*) AS overlap_pairs FROM v a JOIN v b
  ON a.name = b.name AND a.rid < b.rid AND greatest(a.start_dt, b.start_dt) <= least(a.end_dt, b.end_dt)
GROUP BY a.name
"""

HISTORY_CHAIN_BREAKS = f"""
WITH v AS (SELECT name, start_dt, end_dt,
                  lag(end_dt) OVER (PARTITION BY name ORDER BY start_dt NULLS FIRST, end_dt NULLS FIRST,
                                    price NULLS FIRST, change_id NULLS FIRST) AS prev_end_dt,
                  row_number() OVER (PARTITION BY name ORDER BY start_dt NULLS FIRST, end_dt NULLS FIRST,
                                    price NULLS FIRST, change_id NULLS FIRST) AS rn
           FROM ({MAINTAINED_HISTORY})
           WHERE name IS NOT NULL AND start_dt IS NOT NULL AND end_dt IS NOT NULL)
SELECT name, prev_end_dt, start_dt AS next_start_dt FROM v
WHERE rn > 1 AND start_dt <> prev_end_dt + INTERVAL 1 SECOND
"""

PRICE_PREVIOUS_CHANGE = """
SELECT change_id, name, price,
       lag(change_id) OVER (PARTITION BY name ORDER BY ts, change_id) AS prev_change_id,
       lag(price) OVER (PARTITION BY name ORDER BY ts, change_id) AS prev_price
FROM (SELECT DISTINCT change_id, name, price, ts FROM price_changes WHERE name IS NOT NULL)
"""

UNCHANGED_PRICE_VERSIONS = f"""
SELECT change_id, name, price, prev_change_id FROM ({PRICE_PREVIOUS_CHANGE})
WHERE price IS NOT NULL AND price = prev_price
"""

LATE_CHANGES = f"""
WITH c AS (SELECT DISTINCT * FROM price_changes WHERE name IS NOT NULL),
b AS (SELECT c.change_id,
             greatest((SELECT max(e.ts) FROM c e WHERE e.name = c.name AND e.batch_no < c.batch_no),
                      (SELECT max(h.start_dt) - INTERVAL 1 SECOND FROM price_history h
                       WHERE h.name = c.name AND h.end_dt = {OPEN})) AS bound_ts
      FROM c)
SELECT c.change_id, c.name, c.ts, c.batch_no, b.bound_ts FROM c JOIN b USING (change_id)
WHERE c.ts < b.bound_ts
"""

# Changes, late changes and repeated prices per product and load batch.
PRICE_CHANGE_ACTIVITY = f"""
WITH c AS (SELECT DISTINCT change_id, name, batch_no FROM price_changes WHERE name IS NOT NULL)
SELECT c.name, c.batch_no, count(*) AS changes, count(l.change_id) AS late_changes,
       count(r.change_id) AS repeated_prices,
       count(l.change_id) / count(*) AS late_share, count(r.change_id) / count(*) AS repeated_share
FROM c LEFT JOIN ({LATE_CHANGES}) l ON c.change_id = l.change_id
LEFT JOIN ({UNCHANGED_PRICE_VERSIONS}) r ON c.change_id = r.change_id
GROUP BY c.name, c.batch_no
"""

HISTORY_AS_KNOWN = MAINTAINED_HISTORY.replace(
    "FROM price_changes", "FROM (SELECT * FROM price_changes WHERE batch_no <= 42)"
)

TS_TEXT_ROUNDTRIP = """
SELECT change_id, shifted,
       strftime(shifted, '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN microsecond(shifted) % 1000000 = 0 THEN ''
            ELSE '.' || rtrim(lpad(CAST(microsecond(shifted) % 1000000 AS VARCHAR), 6, '0'), '0') END AS shifted_text,
       shifted AS parsed
FROM (SELECT DISTINCT change_id, ts + INTERVAL 1 SECOND AS shifted FROM price_changes)
"""

# Prices valid at the instant as known after batch 42.
PRICES_AS_OF_KNOWN = f"""
SELECT name, price FROM ({HISTORY_AS_KNOWN})
WHERE TIMESTAMP '2025-02-14 12:00:00' BETWEEN start_dt AND end_dt
"""
