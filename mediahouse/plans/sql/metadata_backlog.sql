WITH backlog AS (
    SELECT t.abs_filename FROM media_tree t
    WHERE t.size < 1000000000
      AND NOT EXISTS (SELECT 1 FROM media_metadata m WHERE m.abs_filename = t.abs_filename)
)
SELECT abs_filename FROM backlog
