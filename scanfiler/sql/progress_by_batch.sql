WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
), firsts AS (SELECT path, min(batch_id) AS batch_id FROM ledger GROUP BY path),
b AS (
    SELECT l.batch_id, count(*) AS records, max(recorded_at) AS finished_at,
           (SELECT count(*) FROM firsts f WHERE f.batch_id = l.batch_id) AS new_docs
    FROM ledger l GROUP BY l.batch_id
)
SELECT batch_id, new_docs, records, CAST(sum(new_docs) OVER (ORDER BY batch_id) AS BIGINT) AS cumulative_docs, finished_at FROM b
