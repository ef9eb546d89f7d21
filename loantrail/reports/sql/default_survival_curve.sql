WITH customers AS (
    SELECT customer_id, segment, max(dpd) > 90 AS defaulted,
           date_diff('month', min(snapshot_date),
                     coalesce(min(snapshot_date) FILTER (dpd > 90), max(snapshot_date))) AS duration
    FROM {customer_standing}
    JOIN {customer_codes} USING (customer_id)
    GROUP BY ALL
),
months AS (
    SELECT segment, month_no::INT AS month_no, count(*) AS at_risk,
           count(*) FILTER (defaulted AND month_no = duration) AS defaults
    FROM (SELECT *, unnest(range(duration + 1)) AS month_no FROM customers)
    GROUP BY ALL
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY segment ORDER BY month_no) AS survival
FROM months
