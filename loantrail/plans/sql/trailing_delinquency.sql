SELECT customer_id, snapshot_date, period_window, max(d148) AS d35, min(d148) AS d39,
       count(*) FILTER (d32_d35 > 0) AS d43,
       count(*) FILTER (d32_d35 > 10) AS d47,
       count(*) FILTER (d32_d35 > 30) AS d51,
       count(*) FILTER (d32_d35 > 60) AS d55,
       count(*) FILTER (d32_d35 > 90) AS d59,
       count(*) FILTER (d32_d35 BETWEEN 1 AND 10) AS d67,
       count(*) FILTER (d32_d35 BETWEEN 11 AND 30) AS d71,
       count(*) FILTER (d32_d35 BETWEEN 31 AND 60) AS d75,
       count(*) FILTER (d32_d35 BETWEEN 61 AND 90) AS d79
FROM {window_months}
GROUP BY ALL
