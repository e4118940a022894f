-- uses: valid_requests, accounts_in_scope
WITH assigned AS (
    SELECT DISTINCT r.config_id, all_segments, raw_key, key_values, segments, value_set_name, b.asset_id,
        c.asset_cost_acct, c.asset_cost_account_ccid, coalesce(b.original_cost, 0) AS cost
    FROM valid_requests r
    JOIN asset_records b ON b.ledger_id = r.ledger_id
    JOIN asset_records d ON d.asset_id = b.asset_id AND d.book_type_code = b.book_type_code
    JOIN asset_records c ON c.asset_id = b.asset_id AND c.book_type_code = b.book_type_code
    JOIN accounts_in_scope a ON a.config_id = r.config_id AND a.code_combination_id = d.code_combination_id
    WHERE config_type = 'FA'
        AND b.record_type = 'BOOK' AND d.record_type = 'DISTRIBUTION' AND c.record_type = 'CATEGORY'
        AND b.date_ineffective IS NULL AND d.date_ineffective IS NULL
        AND b.date_placed_in_service <= periodenddate::TIMESTAMP
        AND c.asset_cost_account_ccid IN (SELECT code_combination_id FROM accounts)
        AND c.reserve_account_ccid IN (SELECT code_combination_id FROM accounts)
        AND b.book_type_code = coalesce(r.book_type_code, b.book_type_code)
        AND b.book_class = coalesce(r.book_class, b.book_class)
        AND b.asset_id BETWEEN coalesce(asset_from, b.asset_id) AND coalesce(asset_to, b.asset_id)
        AND c.asset_cost_acct IS NOT NULL
        AND (class_from IS NULL OR try_cast(c.asset_cost_acct AS DECIMAL(38, 10)) >= class_from)
        AND (class_to IS NULL OR try_cast(c.asset_cost_acct AS DECIMAL(38, 10)) <= class_to)
),
totals AS (
    SELECT * EXCLUDE (all_segments, cost), sum(cost) AS amount FROM assigned GROUP BY ALL
)
SELECT config_id, segments, asset_cost_acct AS assetclass, asset_id AS assetnumber, ledger_id AS ledger,
    accountdescription, fiscalyear, period, periodenddate,
    ccy1, if(ccy1 = ccy2, round(amount, 2), round(round(amount * rate, 3), 2))::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(amount, 2)::DECIMAL(18, 2) AS ccy2amt, ccy2 AS ccy3, ccy2amt AS ccy3amt, key_values
FROM totals t
JOIN valid_requests USING (config_id)
LEFT JOIN value_descriptions d ON d.value_set_name = t.value_set_name AND d.flex_value = t.asset_cost_acct
