WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
)
SELECT path, path IN (SELECT path FROM inbox_files) AS in_inbox, arg_max(status, (recorded_at, batch_id)) AS status
FROM ledger GROUP BY path
