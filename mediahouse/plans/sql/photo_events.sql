WITH photos AS (
    SELECT t.abs_filename, json_extract_string(m.exif, '$."EXIF DateTimeOriginal"') AS tag
    FROM media_tree t LEFT JOIN media_metadata m USING (abs_filename)
    WHERE t.type = 'collection'
      AND upper(regexp_extract(t.relative_path, '([^.]*)$', 1)) IN ('JPG', 'JPEG', 'PNG', 'GIF', 'HEIC', 'NEF', 'RW2')
),
dated AS (
    SELECT abs_filename,
           CASE WHEN regexp_full_match(tag, '[0-9]{4}:[0-9]{2}:[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(tag, '%Y:%m:%d %H:%M:%S') AT TIME ZONE 'UTC' END AS taken_ts
    FROM photos
),
numbered AS (
    SELECT *, sum(opens) OVER (ORDER BY taken_ts, abs_filename ROWS UNBOUNDED PRECEDING) AS event
    FROM (SELECT abs_filename, taken_ts,
                 CASE WHEN taken_ts - lag(taken_ts) OVER (ORDER BY taken_ts, abs_filename) <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS opens
          FROM dated WHERE taken_ts IS NOT NULL)
)
SELECT abs_filename, taken_ts, min(taken_ts) OVER w AS event_start, max(taken_ts) OVER w AS event_end, count(*) OVER w AS photos
FROM numbered WINDOW w AS (PARTITION BY event)
UNION ALL
SELECT abs_filename, NULL, NULL, NULL, NULL FROM dated WHERE taken_ts IS NULL
