-- uses: journal_rows
SELECT config_id, documentnumber, je_line_num, len(extras)::INT AS extra_count,
    coalesce(array_to_string([coalesce(e.column_label, '') FOR e IN extras], '|'), '') AS extra_labels,
    coalesce(array_to_string([coalesce(v, '') FOR v IN extra_fields], '|'), '') AS extra_values
FROM journal_rows
WHERE standard
