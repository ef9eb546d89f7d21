WITH sums AS (
    SELECT customer_id, snapshot_date,
           sum(instr_avg_oustanding_lcy_amt)::DECIMAL(28, 2) AS average,
           sum(instr_payment_lcy_amt)::DECIMAL(28, 2) AS paid,
           sum(instr_oustanding_lcy_amt) AS owed,
           max(instr_oustanding_lcy_amt) AS largest
    FROM {active_contracts}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date,
       average AS d1_d4,
       ((paid > owed) IS TRUE)::INT AS d119_d122,
       paid AS d123_d126,
       average AS d154,
       largest AS d155,
       paid / if(owed = 0, 1, owed) AS d159
FROM sums
