WITH RECURSIVE holdings AS (
    SELECT customer_id, instr_nbr,
           sum(if(snapshot_date = DATE '2024-02-29', coalesce(instr_oustanding_lcy_amt, 0), 0))
               AS owed
    FROM {active_contracts}
    WHERE snapshot_date <= DATE '2024-02-29'
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM holdings a JOIN holdings b USING (instr_nbr)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.customer_id, l.other FROM reachable r JOIN links l ON l.customer_id = r.other
)
SELECT r.customer_id, min(r.other) AS group_id, count(DISTINCT r.other) AS group_size,
       sum(h.owed)::DECIMAL(28, 2) AS group_balance
FROM reachable r
JOIN holdings h ON h.customer_id = r.other
GROUP BY ALL
