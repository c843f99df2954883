SELECT 'library_counts' AS report, 1::BIGINT AS rows
UNION ALL SELECT 'files_by_extension', count(*)::BIGINT FROM (SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, file_type, count(*)::BIGINT AS cnt
FROM (SELECT CASE WHEN contains(abs_filename, '.') AND regexp_extract(abs_filename, '([^.]*)$', 1) <> '' THEN regexp_extract(abs_filename, '([^.]*)$', 1) ELSE abs_filename END AS file_type FROM media_tree)
GROUP BY file_type)
UNION ALL SELECT 'files_by_zone', count(*)::BIGINT FROM (SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, type, count(*)::BIGINT AS count FROM media_tree GROUP BY type)
UNION ALL SELECT 'previews_by_zone', count(*)::BIGINT FROM (SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, t.type, count(*)::BIGINT AS count
FROM media_tree t JOIN media_metadata m ON m.abs_filename = t.abs_filename
WHERE m.preview IS NOT NULL
GROUP BY t.type)
UNION ALL SELECT 'captions_by_zone_model', count(*)::BIGINT FROM (SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS ts, t.type, c.caption_conf_id, k.model, count(*)::BIGINT AS count
FROM media_tree t
JOIN media_metadata m ON m.abs_filename = t.abs_filename
JOIN image_captions c ON c.hash = m.hash
JOIN caption_configs k ON k.id = c.caption_conf_id
GROUP BY t.type, c.caption_conf_id, k.model)
UNION ALL SELECT 'collection_duplicates', count(*)::BIGINT FROM (WITH dups AS (
    SELECT m.hash, count(*) AS cnt FROM media_metadata m
    JOIN media_tree t ON t.abs_filename = m.abs_filename AND t.type = 'collection'
    GROUP BY m.hash HAVING count(*) > 1
)
SELECT m.abs_filename, m.hash, m.preview, d.cnt, false AS delete
FROM media_metadata m JOIN dups d ON d.hash = m.hash
ORDER BY d.cnt DESC, m.hash, m.abs_filename)
