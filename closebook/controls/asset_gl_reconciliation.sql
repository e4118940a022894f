-- uses: closed_periods, account_period_totals
WITH assets AS (
    SELECT ledger_id, asset_id, book_type_code, max(original_cost) AS cost, min(date_placed_in_service) AS placed
    FROM asset_records
    WHERE record_type = 'BOOK' AND date_ineffective IS NULL AND book_class = 'CORPORATE'
    GROUP BY ALL
),
cost_accounts AS (
    SELECT asset_id, book_type_code, min(asset_cost_account_ccid) AS code_combination_id
    FROM asset_records
    WHERE record_type = 'CATEGORY' AND date_ineffective IS NULL
    GROUP BY ALL
)
SELECT s.*, coalesce(closing, 0) AS gl_amount, subledger_amount - gl_amount AS difference
FROM (
    SELECT ledger_id, period_name, code_combination_id, sum(coalesce(cost, 0)) AS subledger_amount
    FROM assets
    JOIN cost_accounts USING (asset_id, book_type_code)
    JOIN closed_periods USING (ledger_id)
    WHERE code_combination_id IS NOT NULL AND placed::DATE <= end_date
    GROUP BY ALL
) s
LEFT JOIN account_period_totals USING (ledger_id, period_name, code_combination_id)
