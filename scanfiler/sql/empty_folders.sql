WITH anc AS (
    SELECT DISTINCT 'inbox' AS tree, array_to_string(list_slice(string_split(path, '/'), 1, i), '/') AS path
    FROM inbox_files, range(1, len(string_split(path, '/'))) t(i)
    UNION
    SELECT DISTINCT 'filed' AS tree, array_to_string(list_slice(string_split(path, '/'), 1, i), '/') AS path
    FROM filed_files, range(1, len(string_split(path, '/'))) t(i)
)
SELECT DISTINCT tree, path FROM folders f WHERE NOT EXISTS (SELECT 1 FROM anc a WHERE a.tree = f.tree AND a.path = f.path)
