WITH polls AS (
    SELECT DISTINCT * FROM size_polls
), checks AS (
    SELECT *, lag(size, 1) OVER w AS s1, lag(size, 2) OVER w AS s2
    FROM polls WHERE poll_no <= 20 AND size IS NOT NULL
    WINDOW w AS (PARTITION BY path ORDER BY poll_no, polled_at)
), ready AS (
    SELECT path, min(poll_no) AS ready_poll, arg_min(size, (poll_no, polled_at)) AS ready_size,
           arg_min(polled_at, (poll_no, polled_at)) AS ready_at
    FROM checks WHERE size > 0 AND s1 = size AND s2 = size AND coalesce(readable, false) GROUP BY path
), status AS (
    SELECT p.path,
           CASE WHEN r.ready_poll IS NOT NULL THEN 'ready' WHEN max(p.poll_no) >= 20 THEN 'timeout' ELSE 'pending' END AS status,
           r.ready_poll, r.ready_size, r.ready_at
    FROM polls p LEFT JOIN ready r USING (path) GROUP BY p.path, r.ready_poll, r.ready_size, r.ready_at
), lat AS (
    SELECT s.path,
           (SELECT min(polled_at) FROM polls p WHERE p.path = s.path) AS first_at,
           s.ready_at
    FROM status s WHERE s.status = 'ready'
)
SELECT CAST(first_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ready,
       avg(epoch_us(ready_at) - epoch_us(first_at)) / 1e6 AS mean_s, max(epoch_us(ready_at) - epoch_us(first_at)) / 1e6 AS max_s
FROM lat GROUP BY 1
