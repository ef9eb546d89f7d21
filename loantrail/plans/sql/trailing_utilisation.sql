SELECT customer_id, snapshot_date, period_window,
       min(d156) AS d23, max(d156) AS d27, sum(d156 / period_window) AS d31,
       sum(d127 / period_window) AS d128, max(d127) AS d132, min(d127) AS d136,
       count(*) FILTER (d140_d143 = 1) / period_window AS d140,
       count(*) FILTER (d144_d147 = 1) / period_window AS d144
FROM {window_months}
GROUP BY customer_id, snapshot_date, period_window
