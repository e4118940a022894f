-- uses: text_fields
WITH lines AS (
    SELECT config_id, open_items, file_name, 'data' AS line_kind,
        array_to_string(fields, chr(9)) || if(trailing_tab, chr(9), '') AS line
    FROM text_fields
    UNION ALL
    SELECT DISTINCT config_id, open_items, file_name, 'header',
        array_to_string(labels, chr(9)) || if(trailing_tab, chr(9), '')
    FROM text_fields
    WHERE config_type <> 'FX'
    UNION ALL
    SELECT DISTINCT config_id, false, file_name, 'batch', file_name[-18:-5]
    FROM text_fields
    WHERE config_type = 'GLTRANS'
    UNION ALL
    SELECT config_id, false, 'FXRATE_MAIN_' || upper(config_code) || '_' || strftime(run_ts, '%Y%m%d%H%M%S') || '.txt',
        'header',
        concat_ws(chr(9), 'date', 'fromcurrency', 'tocurrency', 'exchangerate', 'typeid',
            if(custom_text IS NULL, NULL, 'customtext'))
    FROM extract_configs
    WHERE config_type = 'FX'
),
channels AS (
    SELECT config_id, config_type, 'file' AS channel FROM extract_configs WHERE output_type IN ('S', 'X')
    UNION ALL
    SELECT config_id, config_type, 'report' FROM extract_configs WHERE output_type IN ('R', 'X')
)
SELECT config_id, channel, if(channel = 'file', file_name, NULL) AS file_name, line_kind, line, config_type, open_items
FROM lines
JOIN channels USING (config_id)
WHERE channel = 'file' OR line_kind <> 'batch'
