WITH conf AS (
    SELECT c.id, c.model, c.prompt FROM caption_configs c
    WHERE c.id = (SELECT arg_max(caption_conf_id, selection_ts) FROM caption_selections)
)
SELECT id, model, prompt FROM conf
