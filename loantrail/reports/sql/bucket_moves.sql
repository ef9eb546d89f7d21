SELECT m.customer_id, m.snapshot_date, m.balance,
       m.bucket AS from_bucket, coalesce(n.bucket, -1) AS to_bucket
FROM {customer_standing} m
LEFT JOIN {customer_standing} n
  ON n.customer_id = m.customer_id AND n.snapshot_date = last_day(m.snapshot_date + 1)
WHERE m.snapshot_date < m.last_month
