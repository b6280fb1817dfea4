WITH checks AS (
    SELECT *, lag(size, 1) OVER w AS s1, lag(size, 2) OVER w AS s2
    FROM (SELECT DISTINCT * FROM size_polls) WHERE poll_no <= 20 AND size IS NOT NULL
    WINDOW w AS (PARTITION BY path ORDER BY poll_no, polled_at)
), checked AS (
    SELECT path, CASE WHEN path IN (SELECT path FROM checks WHERE size > 0 AND s1 = size AND s2 = size AND readable) THEN 'ready'
                      WHEN max(poll_no) >= 20 THEN 'timeout' ELSE 'pending' END AS status
    FROM size_polls GROUP BY path
), arrived AS (
    SELECT path FROM watch_events WHERE event = 'created' AND NOT coalesce(is_directory, false) AND lower(path) LIKE '%.pdf'
    UNION SELECT dest_path FROM watch_events WHERE event = 'moved' AND lower(dest_path) LIKE '%.pdf'
), known AS (
    SELECT path FROM inbox_files WHERE lower(path) LIKE '%.pdf' UNION SELECT path FROM arrived
)
SELECT k.path, CASE WHEN a.path IS NULL THEN 'backlog' ELSE 'arrival' END AS origin,
       CASE WHEN k.path IN (SELECT regexp_replace(path, '\r$', '') FROM done_ledger) THEN 'recorded'
            WHEN f.path IS NULL THEN 'gone'
            WHEN c.status IN ('timeout', 'pending') THEN c.status
            WHEN c.path IS NULL AND f.length = 0 THEN 'timeout'
            ELSE 'queued' END AS status,
       f.length
FROM known k LEFT JOIN arrived a USING (path) LEFT JOIN inbox_files f USING (path) LEFT JOIN checked c USING (path)
