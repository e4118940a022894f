-- uses: signed_lines
WITH journals AS (
    SELECT je_header_id, ledger_id, period_name, posted_date, last_update_date, count(*) AS line_count,
        sum(coalesce(accounted_dr, 0)) AS debit
    FROM signed_lines
    WHERE status = 'P' AND posted_date IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *,
        max(posted_date) OVER (
            PARTITION BY ledger_id, period_name ORDER BY last_update_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS mark_at_arrival
    FROM journals
)
SELECT je_header_id, ledger_id, period_name, posted_date, mark_at_arrival,
    date_diff('second', posted_date, mark_at_arrival) AS seconds_behind, line_count, debit
FROM marked
WHERE posted_date <= mark_at_arrival
