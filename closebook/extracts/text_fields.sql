-- uses: ledger_balance_rows, new_journal_rows, payables_rows, receivables_rows, asset_rows, inventory_rows
-- uses: exchange_rate_rows
-- Every extract row as the labels and fields of its text form. Open payables are marked open_items.
WITH extract_rows AS (
    SELECT *, 'GLBALS' AS prefix, 14 AS digits FROM ledger_balance_rows WHERE NOT leaf_only
    UNION ALL BY NAME SELECT *, 'GLTRAN' AS prefix, 10 AS digits FROM new_journal_rows
    UNION ALL BY NAME SELECT *, 'APBALS' AS prefix, 14 AS digits FROM payables_rows
    UNION ALL BY NAME SELECT *, 'ARBALS' AS prefix, 10 AS digits FROM receivables_rows WHERE NOT once
    UNION ALL BY NAME SELECT *, 'FABALS' AS prefix, 10 AS digits FROM asset_rows
    UNION ALL BY NAME SELECT *, 'INBALS' AS prefix, 13 AS digits FROM inventory_rows
),
prepared AS (
    SELECT r.*, c.* EXCLUDE (config_id, extras), record_type IS NOT DISTINCT FROM 'OPEN_ITEM' AS open_items,
        [e.segment_label FOR e IN coalesce(layout, []) IF e.segment_disp = 'Y'] AS key_labels,
        [
            CASE WHEN length(trunc(abs(a))::VARCHAR) > digits THEN repeat('#', digits + 4)
                ELSE lpad(regexp_replace(a::VARCHAR, '^(-?)0\.', '\1.'), digits + 4, ' ') END
            FOR a IN [ccy1amt, ccy2amt, ccy3amt]
        ] AS amounts,
        CASE WHEN clean_description = 'Y' OR config_type IN ('FA', 'INV')
            THEN nullif(regexp_replace(accountdescription, '[^\p{L}\p{Nd}'' ]', '', 'g'), '')
            ELSE accountdescription END AS description
    FROM extract_rows r
    JOIN extract_configs c USING (config_id)
),
labelled AS (
    SELECT config_id, prefix, open_items, len(extras) = 0 AS trailing_tab,
        list_concat(
            [[key_labels[i], v] FOR v, i IN key_values],
            if(config_type = 'FA' AND show_asset_class = 'Y', [['assetclass', assetclass]], []),
            if(config_type = 'FA' AND show_asset_number = 'Y', [['assetnumber', assetnumber::VARCHAR]], []),
            if(config_type = 'INV', [
                ['orgid', orgid::VARCHAR], ['orgcode', orgcode], ['orgdescription', orgdescription],
                ['costtype', costtype], ['categoryset', categoryset::VARCHAR], ['item', item::VARCHAR]
            ], []),
            if(exclude_ledger = 'N' AND NOT open_items, [['ledger', ledger::VARCHAR]], []),
            if(exclude_ledger = 'N' AND open_items, [['ledgerid', ledger::VARCHAR], ['ledgername', ledger_name]], []),
            [['accountdescription', rpad(description, 50, ' ')]],
            if(config_type = 'GLTRANS', [], [
                ['fiscalyear', fiscalyear::VARCHAR],
                ['period', if(config_type IN ('FA', 'INV'), period::VARCHAR, printf('%02d', period))]
            ]),
            if(config_type = 'GLTRANS' OR show_period_end = 'Y',
                [['periodenddate', strftime(periodenddate, '%m/%d/%Y')]], []),
            if(config_type = 'GLTRANS', [
                ['postingdate', strftime(postingdate, '%m/%d/%Y')],
                ['documentdate', strftime(documentdate, '%m/%d/%Y')],
                ['documentnumber', documentnumber::VARCHAR]
            ], []),
            [['ccy1', ccy1], ['ccy1amt', amounts[1]], ['ccy2', ccy2], ['ccy2amt', amounts[2]]],
            [['ccy3', ccy3], ['ccy3amt', amounts[3]]],
            [[extras[i].column_label, v] FOR v, i IN coalesce(extra_fields, [])]
        ) AS pairs
    FROM prepared
    UNION ALL
    SELECT config_id, 'FXRATE', false, false,
        list_concat(
            [['date', date_text], ['fromcurrency', fromcurrency], ['tocurrency', tocurrency]],
            [['exchangerate', lpad(regexp_replace(exchangerate::VARCHAR, '^(-?)0\.', '\1.'), 17, ' ')]],
            [['typeid', typeid]],
            if(customtext IS NULL, [], [['customtext', customtext]])
        )
    FROM exchange_rate_rows
    JOIN fx_effective_dates USING (config_id)
    WHERE NOT within_type
)
SELECT config_id, config_code, config_type, output_type, encrypt_flag, prefix, open_items, trailing_tab,
    prefix || '_MAIN_' || upper(config_code) || '_' || strftime(run_ts, '%Y%m%d%H%M%S') || '.txt' AS file_name,
    [regexp_replace(coalesce(p[1], ''), '[\t\r\n]', ' ', 'g') FOR p IN pairs] AS labels,
    [regexp_replace(coalesce(p[2], ''), '[\t\r\n]', ' ', 'g') FOR p IN pairs] AS fields
FROM labelled
JOIN extract_configs USING (config_id)
