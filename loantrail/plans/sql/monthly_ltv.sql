WITH sums AS (
    SELECT customer_id, snapshot_date,
           sum(instr_disbur_lcy_amt) AS disbursed,
           sum(instr_disburse_original_amt / if(ltv_ratio = 0, 1, ltv_ratio)) AS collateral
    FROM {active_contracts}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, disbursed / if(collateral = 0, 1, collateral) AS ltv_ratio
FROM sums
