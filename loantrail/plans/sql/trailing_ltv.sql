SELECT customer_id, snapshot_date, period_window,
       max(ltv_ratio) AS d160, min(ltv_ratio) AS d161, sum(ltv_ratio / period_window) AS d162
FROM {window_months}
GROUP BY ALL
