WITH latest AS (
    SELECT hash, caption FROM (
        SELECT hash, caption,
               row_number() OVER (PARTITION BY hash ORDER BY create_ts DESC, caption_conf_id DESC, caption DESC) AS rn
        FROM image_captions
    ) WHERE rn = 1
),
images AS (
    SELECT t.abs_filename, t.relative_path AS rel_filename,
           regexp_extract(t.abs_filename, '([^/]*)$', 1) AS short_filename,
           CASE WHEN contains(t.abs_filename, '/') THEN regexp_extract(t.abs_filename, '(?s)^(.*)/', 1) ELSE t.abs_filename END AS directory,
           m.preview, l.caption AS latest_caption, m.exif,
           json_extract_string(m.exif, '$."EXIF BodySerialNumber"') AS exif_body_sn,
           json_extract_string(m.exif, '$."Image Make"') AS exif_body_maker,
           json_extract_string(m.exif, '$."Image Model"') AS exif_body_model
    FROM media_tree t
    LEFT JOIN media_metadata m ON m.abs_filename = t.abs_filename
    LEFT JOIN latest l ON l.hash = m.hash
    WHERE t.type = 'collection'
      AND upper(regexp_extract(t.relative_path, '([^.]*)$', 1)) IN ('JPG', 'JPEG', 'PNG', 'GIF', 'HEIC', 'NEF', 'RW2')
)
SELECT * FROM images
