WITH usable AS (
    SELECT * EXCLUDE (loaded_at) FROM loan_snapshots
    WHERE customer_id IS NOT NULL AND day(snapshot_date + 1) = 1
),
dropped AS (
    SELECT * FROM (SELECT * FROM usable EXCEPT ALL SELECT * FROM {active_contracts})
    WHERE instr_oustanding_lcy_amt > 0
)
SELECT snapshot_date,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(instr_oustanding_lcy_amt), 0)::DECIMAL(28, 2) AS balance,
       count(DISTINCT customer_id) FILTER (dpd IS NULL) AS unseen_customers,
       count(DISTINCT customer_id) FILTER (
           instr_dpd_no + instr_dpd_max_no IS NOT NULL
           AND (instr_dpd_no > 90 OR instr_dpd_max_no > 90) AND coalesce(dpd, 0) <= 90
       ) AS hidden_defaults
FROM (SELECT DISTINCT snapshot_date FROM usable)
LEFT JOIN dropped USING (snapshot_date)
LEFT JOIN {customer_standing} USING (customer_id, snapshot_date)
GROUP BY ALL
