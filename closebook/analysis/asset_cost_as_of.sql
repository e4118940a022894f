-- uses: ledger_periods
WITH in_force AS (
    SELECT ledger_id, period_name, book_type_code, asset_id, count(*) AS versions,
        first(coalesce(original_cost, 0) ORDER BY date_effective DESC, coalesce(original_cost, 0) DESC) AS cost
    FROM asset_records
    JOIN (SELECT *, (end_date + 1)::TIMESTAMP AS cut FROM ledger_periods) USING (ledger_id)
    WHERE record_type = 'BOOK' AND date_effective < cut AND (date_ineffective IS NULL OR date_ineffective >= cut)
        AND date_placed_in_service < cut
    GROUP BY ALL
)
SELECT ledger_id, period_name, book_type_code, count(*) AS asset_count, sum(cost) AS total_cost,
    count(*) FILTER (versions > 1) AS overlap_count
FROM in_force
GROUP BY ALL
