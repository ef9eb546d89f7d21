SELECT customer_id, threshold, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS months_over
FROM (SELECT *, unnest([0, 10, 30, 60, 90]) AS threshold FROM {rows_with_days})
WHERE days > threshold
GROUP BY ALL
