WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
)
SELECT path, CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) END AS customer, modified, length FROM inbox_files
WHERE lower(path) LIKE '%.pdf' AND path NOT IN (SELECT path FROM ledger)
