WITH entries AS (
    SELECT path,
           CASE WHEN contains(path, '/') THEN regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) ELSE '' END AS parent,
           regexp_extract(path, '(?s)([^/]*)$', 1) AS name, 'file' AS kind, length
    FROM inbox_files
    UNION ALL
    SELECT DISTINCT path,
           CASE WHEN contains(path, '/') THEN regexp_extract(path, '(?s)^(.*)/[^/]*$', 1) ELSE '' END AS parent,
           regexp_extract(path, '(?s)([^/]*)$', 1) AS name, 'dir' AS kind, CAST(NULL AS BIGINT) AS length
    FROM folders WHERE tree = 'inbox'
)
SELECT path, name, length FROM entries WHERE kind = 'file' AND lower(name) LIKE '%.pdf'
