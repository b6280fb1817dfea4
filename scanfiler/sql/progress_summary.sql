WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
), d AS (SELECT DISTINCT path FROM ledger),
t AS (SELECT path FROM d UNION SELECT path FROM inbox_files WHERE lower(path) LIKE '%.pdf')
SELECT (SELECT count(*) FROM d) AS done, (SELECT count(*) FROM t) AS total,
       CASE WHEN (SELECT count(*) FROM t) > 0 THEN 100.0 * (SELECT count(*) FROM d) / (SELECT count(*) FROM t) ELSE 0.0 END AS percent
