WITH dups AS (
    SELECT m.hash, count(*) AS cnt FROM media_metadata m
    JOIN media_tree t ON t.abs_filename = m.abs_filename AND t.type = 'collection'
    GROUP BY m.hash HAVING count(*) > 1
)
SELECT hash, cnt::BIGINT AS cnt FROM dups
