WITH loans AS (SELECT * EXCLUDE (loaded_at) FROM loan_snapshots)
SELECT snapshot_date,
       day(snapshot_date + 1) = 1 AS is_month_end,
       count(*) AS row_count,
       count(*) - count(DISTINCT loans) AS repeated_rows,
       count(*) FILTER (customer_id IS NULL) AS no_customer,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM borrowers))
           AS unknown_customer,
       count(*) FILTER (
           least(loan_maturity_date, instr_maturity_date, instr_withdraw_date)
           < date_trunc('month', snapshot_date)
       ) AS ended,
       count(*) FILTER (
           instr_disburse_date > snapshot_date OR instr_disburse_date > loan_maturity_date
       ) AS bad_dates,
       count(*) FILTER (
           least(instr_disburse_original_amt, instr_disbur_lcy_amt, instr_auth_lcy_amt,
                 instr_oustanding_lcy_amt, instr_avg_oustanding_lcy_amt, instr_payment_lcy_amt) < 0
       ) AS negative_amount,
       count(*) FILTER ((instr_dpd_no IS NULL)::INT + (instr_dpd_max_no IS NULL)::INT = 1)
           AS half_dpd,
       count(*) FILTER (
           instr_credit_code_cic NOT IN (1, 2, 3, 4, 5)
           OR instr_credit_code_bf_cic NOT IN (1, 2, 3, 4, 5)
       ) AS bad_class
FROM loans
GROUP BY snapshot_date
