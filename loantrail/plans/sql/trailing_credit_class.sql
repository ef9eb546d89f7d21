SELECT customer_id, snapshot_date, period_window, max(d158) AS d83, max(d87_d90) AS d87,
       count(*) FILTER (d158 > 2) AS d91,
       count(*) FILTER (d87_d90 > 2) AS d95
FROM {window_months}
GROUP BY ALL
