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
), c1 AS (
    SELECT *, CASE WHEN kind = 'file' THEN replace(replace(name, 'Documenti ', ''), ' - ', '_') ELSE name END AS _c1 FROM entries
), c3 AS (
    SELECT *, lower(replace(regexp_replace(_c1, '(?s)^[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'), ' ', '_')) AS _c3 FROM c1
), c6 AS (
    SELECT *, CASE WHEN regexp_matches(_c3, '(?s)^(.*)\.([^.]+)$')
        THEN regexp_replace(regexp_extract(_c3, '(?s)^(.*)\.([^.]+)$', 1), '[^A-Za-z0-9_]', '_', 'g') || '.' ||
             regexp_replace(regexp_extract(_c3, '(?s)^(.*)\.([^.]+)$', 2), '[^A-Za-z0-9_]', '_', 'g')
        ELSE regexp_replace(_c3, '[^A-Za-z0-9_]', '_', 'g') END AS _c6 FROM c3
), c8 AS (
    SELECT *, regexp_replace(regexp_replace(_c6, '_{2,}', '_', 'g'), '^_+|_+$', '', 'g') AS _c8 FROM c6
), cleaned AS (
    SELECT *, CASE WHEN kind = 'dir' THEN replace(_c8, '.', '_') ELSE _c8 END AS clean FROM c8
)
SELECT path, kind, name, clean FROM cleaned
