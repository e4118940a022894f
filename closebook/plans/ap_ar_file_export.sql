-- uses: text_lines
SELECT config_id, channel, file_name, line_kind, line
FROM text_lines
WHERE config_type IN ('AP', 'AR') AND NOT open_items
