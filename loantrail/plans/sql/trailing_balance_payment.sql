SELECT customer_id, snapshot_date, period_window,
       sum(d154) / period_window AS d1,
       max(d154) AS d5,
       sum(d159 / period_window) AS d107,
       count(*) FILTER (d159 > 1) / period_window AS d119,
       count(*) FILTER (d123_d126 > 0) / period_window AS d123
FROM {window_months}
GROUP BY customer_id, snapshot_date, period_window
