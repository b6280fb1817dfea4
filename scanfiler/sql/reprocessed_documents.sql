WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
)
SELECT path, list_sort(list(DISTINCT batch_id)) AS batches, list_sort(list(DISTINCT status)) AS statuses
FROM ledger GROUP BY path HAVING count(DISTINCT batch_id) >= 2
