WITH terms AS (
    SELECT customer_id, instr_nbr, snapshot_date,
           max(instr_auth_lcy_amt) AS instr_auth_lcy_amt,
           max(loan_maturity_date) AS loan_maturity_date
    FROM {active_contracts}
    GROUP BY ALL
),
numbered AS (
    SELECT *, date_diff('month', DATE '2000-01-31', snapshot_date) - row_number() OVER (
               PARTITION BY customer_id, instr_nbr, instr_auth_lcy_amt, loan_maturity_date
               ORDER BY snapshot_date
           ) AS run
    FROM terms
),
runs AS (
    SELECT * EXCLUDE (snapshot_date),
           min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
    FROM numbered
    GROUP BY ALL
)
SELECT customer_id, instr_nbr, (row_number() OVER in_time)::INT AS version_no, valid_from, valid_to,
       instr_auth_lcy_amt, loan_maturity_date,
       (loan_maturity_date > lag(loan_maturity_date) OVER in_time) IS TRUE AS is_extended
FROM runs
WINDOW in_time AS (PARTITION BY customer_id, instr_nbr ORDER BY valid_from)
