-- uses: text_fields
-- What the payload files hold, whichever way their rows are split into payloads.
SELECT config_id, if(encrypt_flag = 'Y', 'EJ_', 'J_') || file_name AS file_name,
    if(config_type IN ('FA', 'INV'), config_type, prefix) AS type, config_code || '_API' AS cid, 'T' AS mode,
    array_to_string(labels, chr(9)) AS labels, array_to_string([trim(f, ' ') FOR f IN fields], chr(9)) AS fields
FROM text_fields
WHERE output_type = 'JSON' AND NOT open_items
