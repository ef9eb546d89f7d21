WITH last_calls AS (
    SELECT root_date AS snapshot_date, max(request_id) AS request_id FROM run_requests GROUP BY ALL
),
calls AS (
    SELECT *, EXISTS (
               SELECT 1 FROM run_requests earlier
               WHERE earlier.request_id < c.request_id
                 AND earlier.root_date = last_day(c.snapshot_date - INTERVAL 1 MONTH)
           ) AS compared
    FROM last_calls c
)
SELECT customer_id, snapshot_date, request_id, d154, d123_d126,
       if(compared, d149, NULL) AS d149, if(compared, d150, NULL) AS d150
FROM {prev_month_ratio}
JOIN calls USING (snapshot_date)
