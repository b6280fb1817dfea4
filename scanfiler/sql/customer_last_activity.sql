WITH ledger AS (
    SELECT regexp_replace(path, '\r$', '') AS path, status, batch_id, recorded_at FROM done_ledger
), top AS (SELECT DISTINCT name FROM folders WHERE tree = 'inbox' AND parent = ''),
pending AS (
    SELECT split_part(path, '/', 1) AS customer, count(*) AS n FROM inbox_files
    WHERE lower(path) LIKE '%.pdf' AND contains(path, '/') AND path NOT IN (SELECT path FROM ledger) GROUP BY 1
)
SELECT t.name AS customer,
       (SELECT max(modified) FROM inbox_files f WHERE starts_with(f.path, t.name || '/')) AS last_modified,
       (SELECT max(recorded_at) FROM done_ledger l WHERE starts_with(l.path, t.name || '/')) AS last_done,
       coalesce((SELECT n FROM pending p WHERE p.customer = t.name), 0) AS pending
FROM top t
