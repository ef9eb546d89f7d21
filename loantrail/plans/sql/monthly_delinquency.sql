WITH extremes AS (
    SELECT customer_id, snapshot_date, max(days) AS most, min(days) AS fewest,
           coalesce(max(days), 0) AS dpd,
           max(instr_dpd_no) AS on_the_day, max(instr_dpd_max_no) AS in_the_month
    FROM {rows_with_days}
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, most AS d32_d35, fewest AS d36_d39,
       (dpd >= 1)::INT AS d43_d46,
       (dpd >= 11)::INT AS d63,
       (dpd >= 31)::INT AS d64,
       (dpd >= 61)::INT AS d65,
       (dpd >= 91)::INT AS d66,
       (dpd BETWEEN 1 AND 10)::INT AS d67_d70,
       (dpd BETWEEN 11 AND 30)::INT AS d71_d74,
       (dpd BETWEEN 31 AND 60)::INT AS d75_d78,
       (dpd BETWEEN 61 AND 90)::INT AS d79_d82,
       CASE WHEN on_the_day >= in_the_month THEN on_the_day
            WHEN on_the_day < in_the_month THEN in_the_month END AS d148
FROM extremes
