WITH files AS (
    SELECT t.abs_filename, t.size, m.hash, string_split(t.abs_filename, '/') AS parts
    FROM media_tree t LEFT JOIN media_metadata m USING (abs_filename)
),
located AS (
    SELECT abs_filename, size, hash, array_to_string(parts[:depth], '/') AS folder
    FROM (SELECT *, unnest(range(1, len(parts))) AS depth FROM files)
),
copies AS (SELECT hash, count(*) AS n FROM files GROUP BY hash),
inside AS (SELECT folder, hash, count(*) AS n FROM located WHERE hash IS NOT NULL GROUP BY folder, hash),
alone AS (SELECT folder, count(*) AS only_here FROM inside JOIN copies USING (hash, n) GROUP BY folder)
SELECT folder, count(*) AS files, sum(size)::BIGINT AS bytes, (count(*) - count(hash)) AS unknown,
       coalesce(any_value(only_here), 0) AS only_here
FROM located LEFT JOIN alone USING (folder)
WHERE folder <> ''
GROUP BY folder
