-- uses: actual_balances
WITH points AS (
    SELECT ledger_id, code_combination_id, 12 * period_year + period_num AS t, sum(activity) AS y
    FROM actual_balances
    WHERE period_year IS NOT NULL AND period_num BETWEEN 1 AND 12
    GROUP BY ALL
),
shifted AS (
    SELECT *, t - max(t) OVER (PARTITION BY ledger_id, code_combination_id) - 1 AS x FROM points
),
fitted AS (
    SELECT ledger_id, code_combination_id, count(*)::INT AS n, (n * sum(x * x) - sum(x) * sum(x))::DOUBLE AS spread,
        (n * sum(x * y) - sum(x)::BIGINT * sum(y))::DOUBLE / spread AS slope,
        (sum(x * x)::BIGINT * sum(y) - sum(x)::BIGINT * sum(x * y))::DOUBLE / spread AS intercept
    FROM shifted
    GROUP BY 1, 2
    HAVING count(*) >= 4
)
SELECT ledger_id, code_combination_id, n AS period_count, if(abs(slope) < 0.00001, 0, slope) AS slope,
    if(abs(intercept) < 0.00001, 0, intercept) AS forecast
FROM fitted
