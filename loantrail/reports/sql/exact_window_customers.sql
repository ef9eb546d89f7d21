-- The exact counts that the sketches of trailing windows estimate.
WITH roots AS (
    SELECT DISTINCT snapshot_date, unnest([1, 3, 6, 9, 12]) AS period_window FROM {rows_with_days}
),
months AS (
    SELECT *, last_day(snapshot_date - to_months(unnest(range(period_window)))) AS month_end
    FROM roots
)
SELECT m.snapshot_date, period_window,
       count(*) AS row_count,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (days > 30) AS overdue_customers,
       count(DISTINCT instr_nbr) AS contracts
FROM months m
JOIN {rows_with_days} r ON r.snapshot_date = m.month_end
GROUP BY ALL
