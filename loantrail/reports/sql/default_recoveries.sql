WITH reported AS (SELECT * FROM loan_snapshots WHERE snapshot_date = last_day(snapshot_date)),
dates AS (
    SELECT instr_nbr, max(snapshot_date) AS last_date,
           min(snapshot_date) FILTER (
               instr_dpd_no IS NOT NULL AND instr_dpd_max_no IS NOT NULL
               AND (instr_dpd_no > 90 OR instr_dpd_max_no > 90)
           ) AS default_date
    FROM reported
    GROUP BY instr_nbr
)
SELECT instr_nbr, default_date,
       coalesce(sum(instr_oustanding_lcy_amt) FILTER (snapshot_date = default_date), 0)
           ::DECIMAL(28, 2) AS exposure,
       last_date,
       coalesce(sum(instr_oustanding_lcy_amt) FILTER (snapshot_date = last_date), 0)
           ::DECIMAL(28, 2) AS last_balance,
       last_date = (SELECT max(snapshot_date) FROM reported) AS is_open,
       coalesce(sum(instr_payment_lcy_amt) FILTER (snapshot_date > default_date), 0)
           ::DECIMAL(28, 2) AS recovered,
       if(exposure > 0, recovered / exposure, NULL) AS recovery_rate
FROM reported JOIN dates USING (instr_nbr)
WHERE default_date IS NOT NULL
GROUP BY instr_nbr, default_date, last_date
