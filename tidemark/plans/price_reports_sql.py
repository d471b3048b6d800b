"""Reference SQL for the price reports, for checking them on DuckDB."""

from tidemark.plans.prices_sql import MAINTAINED_HISTORY, OPEN

CURRENT_BY_BATCH = f"""
WITH batches AS (SELECT DISTINCT batch_no FROM price_changes),
known AS (
  SELECT DISTINCT b.batch_no, c.change_id, c.name, c.price, c.ts
  FROM batches b JOIN price_changes c ON c.batch_no <= b.batch_no)
SELECT batch_no, name, price, change_id, ts + INTERVAL 1 SECOND AS start_dt
FROM known
QUALIFY name IS NULL OR row_number() OVER (PARTITION BY batch_no, name ORDER BY ts DESC, change_id DESC) = 1
UNION ALL
SELECT b.batch_no, h.name, h.price, NULL, h.start_dt
FROM batches b, price_history h
WHERE h.end_dt = {OPEN} AND NOT EXISTS (SELECT 1 FROM known k WHERE k.batch_no = b.batch_no AND k.name = h.name)
"""

PRICE_LIST_AT_INSTANTS = f"""
SELECT p."at", count(h.start_dt) AS version_count, CAST(sum(h.price) AS BIGINT) AS price_sum, min(h.price) AS min_price, max(h.price) AS max_price
FROM (SELECT DISTINCT "at" FROM price_probes) p
LEFT JOIN ({MAINTAINED_HISTORY}) h ON p."at" BETWEEN h.start_dt AND h.end_dt
GROUP BY p."at"
"""


def repaired(history: str) -> str:
    """The repair of a history that is given as a query."""
    return f"""
WITH h AS ({history}),
kept AS (
  SELECT * FROM h WHERE name IS NOT NULL AND start_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY name, start_dt
    ORDER BY change_id DESC NULLS LAST, end_dt DESC NULLS LAST, price DESC NULLS LAST) = 1),
spaced AS (
  SELECT * FROM kept
  QUALIFY coalesce(lead(start_dt) OVER (PARTITION BY name ORDER BY start_dt) >= start_dt + INTERVAL 1 SECOND, true))
SELECT change_id, name, price, start_dt,
       coalesce(lead(start_dt) OVER (PARTITION BY name ORDER BY start_dt) - INTERVAL 1 SECOND, {OPEN}) AS end_dt
FROM spaced
UNION ALL
SELECT * FROM h WHERE name IS NULL
"""


PRICE_HISTORY_REPAIR = repaired(MAINTAINED_HISTORY)

PRICE_MONTHLY_REPORT = f"""
WITH months AS (SELECT CAST(range AS TIMESTAMP) AS m FROM range(TIMESTAMP '2024-06-01', TIMESTAMP '2025-04-01', INTERVAL 1 MONTH)),
spans AS (
  SELECT h.name, h.price, m.m, epoch_us(least(h.end_dt, m.m + INTERVAL 1 MONTH)) - epoch_us(greatest(h.start_dt, m.m)) AS us
  FROM ({MAINTAINED_HISTORY}) h, months m
  WHERE h.name IS NOT NULL AND h.price IS NOT NULL AND h.start_dt IS NOT NULL AND h.end_dt IS NOT NULL)
SELECT name, CAST(m AS DATE) AS month, CAST(sum(CAST(price AS HUGEINT) * us) AS DOUBLE) / CAST(sum(us) AS DOUBLE) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(*) AS version_count
FROM spans WHERE us > 0 GROUP BY name, m
"""
