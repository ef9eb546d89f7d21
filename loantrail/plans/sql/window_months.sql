-- Every customer-month as a root, with each horizon and the customer's months inside it.
WITH months AS (SELECT * FROM {backfill_monthly_features}),
roots AS (SELECT customer_id, snapshot_date, unnest([3, 6, 9, 12]) AS period_window FROM months)
SELECT r.*, m.snapshot_date AS month_end, m.* EXCLUDE (customer_id, snapshot_date)
FROM roots r
JOIN months m USING (customer_id)
WHERE date_diff('month', m.snapshot_date, r.snapshot_date) BETWEEN 0 AND r.period_window - 1
