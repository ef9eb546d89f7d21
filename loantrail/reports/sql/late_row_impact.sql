WITH punctual AS MATERIALIZED (
    SELECT * FROM loan_snapshots WHERE loaded_at::DATE <= snapshot_date + 5
),
complete AS (
    SELECT customer_id, snapshot_date, count(*) AS n, max(days) AS days,
           sum(instr_avg_oustanding_lcy_amt)::DECIMAL(28, 2) AS balance
    FROM {rows_with_days}
    GROUP BY ALL
),
on_time AS (
    SELECT customer_id, snapshot_date, count(*) AS n, max(days) AS days,
           sum(instr_avg_oustanding_lcy_amt)::DECIMAL(28, 2) AS balance
    FROM {rows_with_days on punctual}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, c.n - coalesce(o.n, 0) AS late_rows,
       coalesce(o.n, 0) AS on_time_rows, c.balance AS d154, o.balance AS d154_on_time,
       c.days AS d32_d35, o.days AS d32_d35_on_time
FROM complete c
LEFT JOIN on_time o USING (customer_id, snapshot_date)
WHERE late_rows > 0
