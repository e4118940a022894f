SELECT ledger_id, value_set_name,
    CASE WHEN regexp_full_match(application_column_name, 'SEGMENT[1-9]') THEN application_column_name[8]::INT END
        AS segment_position
FROM (SELECT ledger_id, unnest(segments, recursive := true) FROM ledgers)
WHERE attribute_type = 'GL_ACCOUNT'
