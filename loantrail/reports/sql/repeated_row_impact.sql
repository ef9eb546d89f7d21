WITH once AS MATERIALIZED (SELECT DISTINCT * EXCLUDE (loaded_at) FROM loan_snapshots),
counts AS (
    SELECT customer_id, snapshot_date, count(DISTINCT loan) AS distinct_rows,
           count(*) - count(DISTINCT loan) AS repeated_rows
    FROM {active_contracts} loan
    GROUP BY customer_id, snapshot_date
)
SELECT counts.*, a.d154, o.d154 AS d154_once, a.d123_d126, o.d123_d126 AS d123_d126_once
FROM counts
JOIN {monthly_balance_payment} a USING (customer_id, snapshot_date)
JOIN {monthly_balance_payment on once} o USING (customer_id, snapshot_date)
WHERE repeated_rows > 0
