SELECT r.review_id, r.customer_id, r.review_date, f.* EXCLUDE (customer_id, period_window)
FROM credit_reviews r
LEFT JOIN {history_12m} f ON f.customer_id = r.customer_id AND f.snapshot_date < r.review_date
QUALIFY row_number() OVER (PARTITION BY r.review_id ORDER BY f.snapshot_date DESC) = 1
