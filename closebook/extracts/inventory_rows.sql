-- uses: valid_requests, accounts_in_scope
WITH totals AS (
    SELECT r.config_id, o.material_account AS code_combination_id, o.organization_id AS orgid,
        o.organization_code AS orgcode, o.organization_name AS orgdescription, c.cost_type AS costtype,
        k.category_set_id AS categoryset, o.inventory_item_id AS item, c.item_cost,
        sum(o.primary_transaction_quantity * coalesce(c.item_cost, 0)) AS amount
    FROM valid_requests r
    JOIN stock_records o ON o.ledger_id = r.ledger_id
    JOIN stock_records c ON c.inventory_item_id = o.inventory_item_id AND c.organization_id = o.organization_id
    JOIN stock_records k ON k.inventory_item_id = o.inventory_item_id AND k.organization_id = o.organization_id
    WHERE config_type = 'INV' AND o.record_type = 'ONHAND' AND c.record_type = 'COST' AND k.record_type = 'CATEGORY'
        AND o.date_received <= periodenddate::TIMESTAMP AND o.organization_id BETWEEN org_from AND org_to
        AND o.inventory_item_id
            BETWEEN coalesce(item_from, o.inventory_item_id) AND coalesce(item_to, o.inventory_item_id)
        AND c.cost_type = coalesce(r.cost_type, c.cost_type)
        AND k.category_set_id = coalesce(r.category_set_id, k.category_set_id)
    GROUP BY ALL
),
translated AS (
    -- The whole and the fraction are multiplied apart, since one product would not fit 38 digits.
    SELECT *, round(amount, 0) * rate + trunc((amount - round(amount, 0)) * rate, 22) AS reported
    FROM totals
    JOIN valid_requests USING (config_id)
)
SELECT config_id, segments, orgid, orgcode, orgdescription, costtype, categoryset, item, ledger_id AS ledger,
    accountdescription, fiscalyear, period, periodenddate,
    ccy1, if(ccy1 = ccy2, round(amount, 2), round(round(reported, 3), 2))::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(amount, 2)::DECIMAL(18, 2) AS ccy2amt, ccy2 AS ccy3, ccy2amt AS ccy3amt, key_values
FROM translated
JOIN accounts_in_scope USING (config_id, code_combination_id)
