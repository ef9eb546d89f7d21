SELECT customer_id, snapshot_date,
       max(instr_credit_code_bf_cic) AS d87_d90,
       (bool_or(instr_credit_code_cic >= 3) IS TRUE)::INT AS d91_d94,
       (bool_or(instr_credit_code_bf_cic >= 3) IS TRUE)::INT AS d95_d98,
       max(instr_credit_code_cic) AS d158
FROM {active_contracts}
GROUP BY ALL
