WITH lost AS (
    SELECT hash FROM image_captions WHERE hash IS NOT NULL
    UNION SELECT hash FROM file_deleted_log WHERE hash IS NOT NULL
    EXCEPT SELECT hash FROM media_metadata
)
SELECT hash,
       (SELECT max({'t': create_ts, 'c': caption_conf_id, 'x': caption}).x FROM image_captions i WHERE i.hash = lost.hash) AS caption,
       (SELECT max({'t': tree_del_ts, 'p': abs_filename}).p FROM file_deleted_log d WHERE d.hash = lost.hash) AS last_path,
       (SELECT max(tree_del_ts) FROM file_deleted_log d WHERE d.hash = lost.hash) AS deleted_ts,
       (SELECT count(*) FROM file_deleted_log d WHERE d.hash = lost.hash) AS deletions
FROM lost
