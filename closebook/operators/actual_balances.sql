-- Actual balance rows. The strict closings are null when an amount is missing; the other sums take null as 0.
SELECT *,
    coalesce(begin_balance_dr_beq, 0) - coalesce(begin_balance_cr_beq, 0) AS opening,
    coalesce(period_net_dr_beq, 0) - coalesce(period_net_cr_beq, 0) AS activity,
    opening + activity AS closing,
    coalesce(begin_balance_dr, 0) + coalesce(period_net_dr, 0) - coalesce(begin_balance_cr, 0)
        - coalesce(period_net_cr, 0) AS entered_closing,
    begin_balance_dr_beq + period_net_dr_beq - begin_balance_cr_beq - period_net_cr_beq AS strict_closing,
    begin_balance_dr + period_net_dr - begin_balance_cr - period_net_cr AS strict_entered_closing
FROM gl_balances
WHERE actual_flag = 'A'
