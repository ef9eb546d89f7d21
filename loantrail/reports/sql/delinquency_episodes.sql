WITH overdue AS (SELECT * FROM {customer_standing} WHERE dpd > 0),
endings AS (
    SELECT m.customer_id, m.snapshot_date AS end_date,
           CASE WHEN n.customer_id IS NOT NULL THEN 'cured'
                WHEN m.snapshot_date = m.last_month THEN 'open'
                ELSE 'left' END AS outcome
    FROM overdue m
    LEFT JOIN {customer_standing} n
      ON n.customer_id = m.customer_id AND n.snapshot_date = last_day(m.snapshot_date + 1)
    WHERE coalesce(n.dpd, 0) <= 0
)
SELECT m.customer_id, min(m.snapshot_date) AS start_date, e.end_date, count(*) AS month_count,
       max(m.dpd) AS peak_dpd, e.outcome
FROM overdue m
ASOF JOIN endings e ON e.customer_id = m.customer_id AND m.snapshot_date <= e.end_date
GROUP BY ALL
