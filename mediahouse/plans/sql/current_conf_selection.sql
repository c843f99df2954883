SELECT arg_max(caption_conf_id, selection_ts) AS caption_conf_id
FROM caption_selections
HAVING count(*) > 0
