WITH accruals AS (
    SELECT a.je_header_id, a.ledger_id, a.period_name, a.accrual_rev_period_name AS due_period,
        count(r.je_header_id) AS reversal_count,
        CASE
            WHEN reversal_count = 0 THEN 'not_reversed'
            WHEN reversal_count > 1 THEN 'reversed_twice'
            WHEN min(r.period_name) <> due_period THEN 'wrong_period'
        END AS problem
    FROM journal_headers a
    LEFT JOIN journal_headers r ON r.reversed_je_header_id = a.je_header_id AND r.posted_date IS NOT NULL
    WHERE a.actual_flag = 'A' AND a.posted_date IS NOT NULL AND a.accrual_rev_period_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *,
    (SELECT coalesce(sum(accounted_dr), 0) FROM journal_lines l WHERE l.je_header_id = a.je_header_id AND status = 'P')
        AS debit
FROM accruals a
WHERE problem IS NOT NULL
