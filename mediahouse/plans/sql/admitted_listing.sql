WITH listed AS (
    SELECT 'collection' AS type, abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_collection
    UNION ALL
    SELECT 'archive', abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_archive
    UNION ALL
    SELECT 'trash', abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM listing_trash
),
folded AS (
    SELECT *, translate(abs_filename, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lp
    FROM listed
),
admitted AS (
    SELECT DISTINCT type, abs_filename, last_modified_ts, size, snapshot_time, base_path, relative_path
    FROM folded
    WHERE size <> 0
    AND NOT contains(lp, '/captureone/')
    AND NOT contains(abs_filename, '/.')
    AND NOT ends_with(lp, '.xmp')
    AND NOT ends_with(abs_filename, '/tree.csv')
    AND (ends_with(lp, '.rw2') OR ends_with(lp, '.jpg') OR ends_with(lp, '.jpeg')
         OR ends_with(lp, '.heic') OR ends_with(lp, '.nef') OR ends_with(lp, '.gif')
         OR ends_with(lp, '.png') OR ends_with(lp, '.mp4') OR ends_with(lp, '.mov'))
)
SELECT * FROM admitted
