WITH sums AS (
    SELECT customer_id, snapshot_date, instr_nbr,
           sum(instr_oustanding_lcy_amt) AS outstanding,
           sum(instr_payment_lcy_amt) AS payment,
           sum(instr_disbur_lcy_amt) AS disbursed,
           nullif(max(instr_auth_lcy_amt), 0) AS authorised
    FROM {active_contracts}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, instr_nbr,
       outstanding::DECIMAL(28, 2) AS outstanding,
       payment::DECIMAL(28, 2) AS payment,
       coalesce(authorised, disbursed, outstanding)::DECIMAL(28, 2) AS credit_limit,
       CASE WHEN authorised IS NOT NULL THEN 'authorised'
            WHEN disbursed IS NOT NULL THEN 'disbursed'
            ELSE 'outstanding' END AS limit_source,
       outstanding / if(credit_limit = 0, 1, credit_limit) AS utilisation
FROM sums
