WITH active AS (SELECT * FROM {active_contracts}),
periods AS (
    SELECT customer_id, snapshot_date, 'age' AS kind, instr_disburse_date AS b, snapshot_date AS a
    FROM active
    UNION ALL
    SELECT customer_id, snapshot_date, 'remaining', snapshot_date, loan_maturity_date FROM active
    UNION ALL
    SELECT customer_id, snapshot_date, 'full', instr_disburse_date, loan_maturity_date FROM active
),
lengths AS (
    SELECT *,
           date_diff('month', b, a)
           + if(a = last_day(a) AND b = last_day(b), 0, (day(a) - day(b)) / 31) AS months
    FROM periods
)
SELECT customer_id, snapshot_date,
       max(months) FILTER (kind = 'age') AS d9,
       max(months) FILTER (kind = 'remaining') AS d11,
       max(months) FILTER (kind = 'full') AS d12
FROM lengths
GROUP BY ALL
