SELECT TIMESTAMPTZ '2026-12-01 03:00:00+00' AS now,
       z.a AS known_files_archive, z.c AS known_files_collection, z.t AS known_files_trash,
       z.a + z.c + z.t AS known_files_total,
       CASE WHEN z.a + z.c = 0 THEN NULL ELSE m.total::DOUBLE / (z.a + z.c) END AS metadata_ratio,
       m.total AS metadata_total, m.nopreview AS metadata_nopreview, m.noexif AS metadata_noexif,
       m.full_ AS metadata_full
FROM (SELECT count(*) FILTER (WHERE type = 'archive')::BIGINT AS a,
             count(*) FILTER (WHERE type = 'collection')::BIGINT AS c,
             count(*) FILTER (WHERE type = 'trash')::BIGINT AS t FROM media_tree) z,
     (SELECT count(*)::BIGINT AS total,
             count(*) FILTER (WHERE preview IS NULL OR octet_length(preview) < 100)::BIGINT AS nopreview,
             count(*) FILTER (WHERE exif IS NULL OR exif = '{}')::BIGINT AS noexif,
             count(*) FILTER (WHERE exif IS NOT NULL AND exif <> '{}' AND octet_length(preview) > 100)::BIGINT AS full_
      FROM media_metadata) m
