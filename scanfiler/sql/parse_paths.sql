WITH s AS (SELECT path, string_split(path, '/') AS segs FROM inbox_files)
SELECT path,
       CASE WHEN len(segs) >= 2 THEN segs[1] ELSE '.' END AS customer,
       CASE WHEN len(segs) >= 2 THEN list_slice(segs, 2, len(segs) - 1) ELSE CAST([] AS VARCHAR[]) END AS subfolders,
       CASE WHEN regexp_matches(segs[len(segs)], '(?s)^.+\.[^.]*$') THEN regexp_extract(segs[len(segs)], '(?s)^(.+)\.[^.]*$', 1)
            ELSE segs[len(segs)] END AS base
FROM s
