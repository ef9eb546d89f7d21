WITH followed AS (
    SELECT snapshot_date, bucket, EXISTS (
               SELECT 1 FROM {customer_standing} n
               WHERE n.customer_id = m.customer_id AND n.bucket = 5
                 AND date_diff('month', m.snapshot_date, n.snapshot_date) BETWEEN 1 AND 12
           ) AS defaulted
    FROM {customer_standing} m
    WHERE bucket <= 4 AND date_diff('month', snapshot_date, last_month) >= 12
)
SELECT snapshot_date, bucket, count(*) AS customers, count(*) FILTER (defaulted) AS defaults,
       avg(defaulted::INT) AS default_rate
FROM followed
GROUP BY ALL
