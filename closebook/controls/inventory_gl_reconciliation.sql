-- uses: closed_periods, account_period_totals
WITH costs AS (
    SELECT inventory_item_id, organization_id, max(item_cost) AS unit_cost
    FROM stock_records
    WHERE record_type = 'COST' AND cost_type = 'Frozen'
    GROUP BY ALL
)
SELECT s.* EXCLUDE (uncosted_rows), round(coalesce(closing, 0), 2) AS gl_amount,
    subledger_amount - gl_amount AS difference, uncosted_rows
FROM (
    SELECT ledger_id, period_name, material_account AS code_combination_id,
        round(sum(coalesce(primary_transaction_quantity * unit_cost, 0)), 2) AS subledger_amount,
        count(*) - count(unit_cost) AS uncosted_rows
    FROM stock_records
    LEFT JOIN costs USING (inventory_item_id, organization_id)
    JOIN closed_periods USING (ledger_id)
    WHERE record_type = 'ONHAND' AND material_account IS NOT NULL AND date_received::DATE <= end_date
    GROUP BY ALL
) s
LEFT JOIN account_period_totals USING (ledger_id, period_name, code_combination_id)
