WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
)
SELECT path, arg_max(status, (recorded_at, batch_id)) AS status, arg_max(batch_id, (recorded_at, batch_id)) AS batch_id,
       min(recorded_at) AS first_recorded_at, count(*) AS records
FROM ledger GROUP BY path
