SELECT ledger_id, chart_of_accounts_id, application_column_name, segment_name, segment_num AS display_order,
    upper(segment_name) AS column_name,
    CASE WHEN lower(segment_name) = 'company' THEN 'companycode'
        ELSE nullif(regexp_replace(lower(segment_name), '[^\p{L}\p{Nd}'']', '', 'g'), '') END AS label
FROM (SELECT ledger_id, chart_of_accounts_id, unnest(segments, recursive := true) FROM ledgers)
WHERE segment_num <= 4
