WITH followed AS (
    SELECT m.snapshot_date, m.bureau_class::INT AS from_class,
           CASE WHEN n.customer_id IS NULL THEN -1
                WHEN n.bureau_class BETWEEN 1 AND 5 THEN n.bureau_class
                ELSE 0 END::INT AS to_class
    FROM {customer_standing} m
    LEFT JOIN {customer_standing} n
      ON n.customer_id = m.customer_id
     AND n.snapshot_date = last_day(m.snapshot_date + INTERVAL 12 MONTH)
    WHERE m.bureau_class BETWEEN 1 AND 5 AND date_diff('month', m.snapshot_date, m.last_month) >= 12
)
SELECT *, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_class) AS share
FROM followed
GROUP BY snapshot_date, from_class, to_class
