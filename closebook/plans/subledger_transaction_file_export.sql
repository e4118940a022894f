-- uses: ap_transaction_extract, ar_transaction_extract
WITH transactions AS (
    SELECT *, 'APTRAN' AS prefix, [['supplier', supplier::VARCHAR]] AS details FROM ap_transaction_extract
    UNION ALL BY NAME
    SELECT *, 'ARTRAN' AS prefix, [['customer', customer::VARCHAR], ['accountclass', accountclass]] AS details
    FROM ar_transaction_extract
),
labelled AS (
    SELECT config_id, output_type,
        prefix || '_MAIN_' || upper(config_code) || '_' || strftime(run_ts, '%Y%m%d%H%M%S') || '.txt' AS file_name,
        [lpad(regexp_replace(v::VARCHAR, '^(-?)0\.', '\1.'), 18, ' ') FOR v IN [ccy1amt, ccy2amt, ccy3amt]] AS amounts,
        if(clean_description = 'Y', nullif(regexp_replace(t.accountdescription, '[^\p{L}\p{Nd}'' ]', '', 'g'), ''),
            t.accountdescription) AS description,
        [[shown[i].segment_label, v] FOR v, i IN key_values] AS keys,
        list_concat(
            keys,
            if(exclude_ledger = 'N', [['ledger', ledger::VARCHAR]], []),
            [['accountdescription', rpad(description, 50, ' ')]],
            [['periodenddate', strftime(periodenddate, '%m/%d/%Y')]],
            [['postingdate', strftime(postingdate, '%m/%d/%Y')], ['documentnumber', documentnumber::VARCHAR]],
            details,
            [['ccy1', ccy1], ['ccy1amt', amounts[1]], ['ccy2', ccy2], ['ccy2amt', amounts[2]]],
            [['ccy3', ccy3], ['ccy3amt', amounts[3]]]
        ) AS pairs
    FROM transactions t
    JOIN accounts_in_scope USING (config_id, code_combination_id)
    JOIN extract_configs USING (config_id)
),
lines AS (
    SELECT config_id, output_type, file_name, 'data' AS line_kind, [p[2] FOR p IN pairs] AS fields FROM labelled
    UNION ALL
    SELECT DISTINCT config_id, output_type, file_name, 'header', [p[1] FOR p IN pairs] FROM labelled
)
SELECT config_id, channel, if(channel = 'file', file_name, NULL) AS file_name, line_kind,
    array_to_string([regexp_replace(coalesce(f, ''), '[\t\r\n]', ' ', 'g') FOR f IN fields], chr(9)) AS line
FROM lines
JOIN (VALUES ('S', 'file'), ('R', 'report'), ('X', 'file'), ('X', 'report')) channels(output_type, channel)
    USING (output_type)
