WITH latest AS (
    SELECT file_type, arg_max(cnt, ts) AS cnt, max(ts) AS ts
    FROM extension_history GROUP BY file_type
)
SELECT l.file_type, l.cnt, l.ts AS last_seen,
       coalesce(list_sort(list_distinct(list(t.abs_filename) FILTER (WHERE t.abs_filename IS NOT NULL))),
                []::VARCHAR[]) AS abs_filenames
FROM latest l
LEFT JOIN media_tree t ON ends_with(t.abs_filename, '.' || l.file_type) OR t.abs_filename = l.file_type
WHERE lower(l.file_type) NOT IN ('nef', 'jpg', 'jpeg', 'png', 'rw2', 'mov', 'heic', 'avi', 'mp4', 'bmp', 'gif')
GROUP BY l.file_type, l.cnt, l.ts
