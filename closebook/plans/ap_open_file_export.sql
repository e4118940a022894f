-- uses: text_lines
SELECT config_id, channel, file_name, line_kind, line FROM text_lines WHERE open_items
