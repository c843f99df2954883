WITH listed AS (
    SELECT 'collection' AS type, abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_collection
    UNION ALL
    SELECT 'archive', abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_archive
    UNION ALL
    SELECT 'trash', abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_trash
)
SELECT DISTINCT * FROM listed
