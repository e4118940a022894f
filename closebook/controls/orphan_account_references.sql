WITH used(table_name, column_name, missing_id) AS (
    SELECT 'journal_lines', 'code_combination_id', code_combination_id FROM journal_lines
    UNION ALL SELECT 'gl_balances', 'code_combination_id', code_combination_id FROM gl_balances
    UNION ALL SELECT 'ap_records', 'code_combination_id', code_combination_id FROM ap_records
    UNION ALL SELECT 'ar_records', 'code_combination_id', code_combination_id FROM ar_records
        WHERE record_type = 'DISTRIBUTION'
    UNION ALL SELECT 'asset_records', 'code_combination_id', code_combination_id FROM asset_records
        WHERE record_type = 'DISTRIBUTION'
    UNION ALL SELECT 'asset_records', 'asset_cost_account_ccid', asset_cost_account_ccid FROM asset_records
        WHERE record_type = 'CATEGORY'
    UNION ALL SELECT 'asset_records', 'reserve_account_ccid', reserve_account_ccid FROM asset_records
        WHERE record_type = 'CATEGORY'
    UNION ALL SELECT 'stock_records', 'material_account', material_account FROM stock_records
        WHERE record_type = 'ONHAND'
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM used
WHERE missing_id IS NULL OR missing_id NOT IN (SELECT code_combination_id FROM accounts)
GROUP BY ALL
