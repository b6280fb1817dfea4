WITH f AS (SELECT path, length, string_split(path, '/') AS segs FROM inbox_files WHERE lower(path) LIKE '%.pdf'),
r AS (
    SELECT path, length,
        CASE WHEN length = 0 THEN 'empty'
             WHEN starts_with(segs[len(segs)], '_') OR starts_with(segs[len(segs)], '.') THEN 'hidden_name'
             WHEN len(list_filter(list_slice(segs, 1, len(segs) - 1), lambda s: starts_with(s, '_') OR starts_with(s, '.'))) > 0 THEN 'hidden_folder'
        END AS reason
    FROM f
)
SELECT path, reason, length FROM r WHERE reason IS NOT NULL
