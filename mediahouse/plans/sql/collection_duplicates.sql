WITH dups AS (
    SELECT m.hash, count(*) AS cnt FROM media_metadata m
    JOIN media_tree t ON t.abs_filename = m.abs_filename AND t.type = 'collection'
    GROUP BY m.hash HAVING count(*) > 1
)
SELECT m.abs_filename, m.hash, m.preview, d.cnt, false AS delete
FROM media_metadata m JOIN dups d ON d.hash = m.hash
ORDER BY d.cnt DESC, m.hash, m.abs_filename
