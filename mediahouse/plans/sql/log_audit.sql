SELECT t.abs_filename, 'missing_log' AS issue FROM media_tree t
WHERE NOT EXISTS (SELECT 1 FROM file_log l WHERE l.abs_filename = t.abs_filename)
UNION ALL
SELECT l.abs_filename, 'orphan_log' FROM file_log l
WHERE NOT EXISTS (SELECT 1 FROM media_tree t WHERE t.abs_filename = l.abs_filename)
UNION ALL
SELECT l.abs_filename, 'stale_hash' FROM file_log l JOIN media_metadata m ON m.abs_filename = l.abs_filename
WHERE l.hash IS NOT NULL AND l.hash <> m.hash
UNION ALL
SELECT l.abs_filename, 'missing_metadata_stamp' FROM file_log l JOIN media_metadata m ON m.abs_filename = l.abs_filename
WHERE l.metadata_add_ts IS NULL
