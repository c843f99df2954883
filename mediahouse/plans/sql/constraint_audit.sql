WITH keyed AS (
    SELECT 'media_tree' AS table_name, count(*) AS n, bool_or(abs_filename IS NULL) AS has_null
    FROM media_tree GROUP BY abs_filename
    UNION ALL SELECT 'media_metadata', count(*), bool_or(abs_filename IS NULL) FROM media_metadata GROUP BY abs_filename
    UNION ALL SELECT 'caption_configs', count(*), bool_or(id IS NULL) FROM caption_configs GROUP BY id
    UNION ALL SELECT 'caption_selections', count(*), bool_or(selection_ts IS NULL) FROM caption_selections GROUP BY selection_ts
    UNION ALL SELECT 'file_log', count(*), bool_or(abs_filename IS NULL) FROM file_log GROUP BY abs_filename
    UNION ALL SELECT 'file_deleted_log', count(*), bool_or(abs_filename IS NULL OR tree_del_ts IS NULL)
    FROM file_deleted_log GROUP BY abs_filename, tree_del_ts
),
keys AS (
    SELECT t.table_name, 'key' AS rule, coalesce(sum(k.n) FILTER (WHERE k.n > 1 OR k.has_null), 0)::BIGINT AS violations
    FROM (VALUES ('media_tree'), ('media_metadata'), ('caption_configs'), ('caption_selections'),
                 ('file_log'), ('file_deleted_log')) t(table_name)
    LEFT JOIN keyed k ON k.table_name = t.table_name
    GROUP BY t.table_name
),
nulls AS (
    SELECT 'media_tree' AS table_name, 'not_null' AS rule, count(*) FILTER (WHERE abs_filename IS NULL OR size IS NULL
           OR last_modified_ts IS NULL OR type IS NULL OR base_path IS NULL OR relative_path IS NULL)::BIGINT AS violations
    FROM media_tree
    UNION ALL SELECT 'media_metadata', 'not_null', count(*) FILTER (WHERE abs_filename IS NULL OR hash IS NULL)::BIGINT
    FROM media_metadata
    UNION ALL SELECT 'image_captions', 'not_null', count(*) FILTER (WHERE hash IS NULL OR caption_conf_id IS NULL
           OR caption IS NULL OR create_ts IS NULL)::BIGINT FROM image_captions
    UNION ALL SELECT 'caption_configs', 'not_null', count(*) FILTER (WHERE id IS NULL OR model IS NULL
           OR prompt IS NULL)::BIGINT FROM caption_configs
    UNION ALL SELECT 'caption_selections', 'not_null', count(*) FILTER (WHERE selection_ts IS NULL
           OR caption_conf_id IS NULL)::BIGINT FROM caption_selections
    UNION ALL SELECT 'file_log', 'not_null', count(*) FILTER (WHERE abs_filename IS NULL OR tree_add_ts IS NULL)::BIGINT
    FROM file_log
    UNION ALL SELECT 'file_deleted_log', 'not_null', count(*) FILTER (WHERE abs_filename IS NULL OR tree_del_ts IS NULL
           OR tree_add_ts IS NULL)::BIGINT FROM file_deleted_log
),
refs AS (
    SELECT 'media_metadata' AS table_name, 'reference' AS rule, count(*)::BIGINT AS violations
    FROM media_metadata m
    WHERE m.abs_filename IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM media_tree t WHERE t.abs_filename = m.abs_filename)
    UNION ALL
    SELECT 'caption_selections', 'reference', count(*)::BIGINT
    FROM caption_selections s
    WHERE s.caption_conf_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM caption_configs c WHERE c.id = s.caption_conf_id)
)
SELECT * FROM keys UNION ALL SELECT * FROM nulls UNION ALL SELECT * FROM refs
