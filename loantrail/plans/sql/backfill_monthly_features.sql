SELECT customer_id, snapshot_date, d9, d11, d12, d1_d4, d32_d35, d36_d39, ltv_ratio, d43_d46,
       d63, d64, d65, d66, d67_d70, d71_d74, d75_d78, d79_d82, d87_d90, d91_d94, d95_d98,
       d119_d122, b.d123_d126, d127, d140_d143, d144_d147, d148, d149, d150, b.d154, d155, d156,
       d158, d159
FROM {monthly_balance_payment} b
JOIN {monthly_tenor} USING (customer_id, snapshot_date)
JOIN {monthly_delinquency} USING (customer_id, snapshot_date)
JOIN {monthly_credit_class} USING (customer_id, snapshot_date)
JOIN {monthly_ltv} USING (customer_id, snapshot_date)
JOIN {monthly_utilisation} USING (customer_id, snapshot_date)
JOIN {prev_month_ratio} USING (customer_id, snapshot_date)
