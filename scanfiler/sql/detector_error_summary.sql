WITH trials AS (SELECT DISTINCT * FROM osd_trials)
SELECT regexp_replace(error, '(?s)^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS message, count(*) AS trials,
       count(DISTINCT (path, page_no)) AS pages, min(scored_at) AS first_at, max(scored_at) AS last_at
FROM trials WHERE status = 'error' GROUP BY 1
