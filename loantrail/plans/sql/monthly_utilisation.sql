WITH sums AS (
    SELECT customer_id, snapshot_date, sum(outstanding) AS owed, sum(payment) AS paid,
           if(sum(credit_limit) = 0, 1, sum(credit_limit)) AS total_limit
    FROM {contract_utilisation}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date,
       owed / total_limit AS d127,
       ((sign(5 * owed - 4 * total_limit) = sign(total_limit)) IS TRUE)::INT AS d140_d143,
       ((sign(owed - total_limit) = sign(total_limit)) IS TRUE)::INT AS d144_d147,
       paid / total_limit AS d156
FROM sums
