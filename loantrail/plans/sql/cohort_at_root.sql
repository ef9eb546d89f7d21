WITH months AS (
    SELECT DISTINCT customer_id, snapshot_date,
           date_diff('month', snapshot_date, DATE '2024-02-29') AS back
    FROM {active_contracts}
    WHERE back >= 0
)
SELECT customer_id,
       min(snapshot_date) AS first_active_date,
       max(snapshot_date) FILTER (back > 0) AS previous_active_date,
       count(*) FILTER (back < 3) AS months_3,
       count(*) FILTER (back < 6) AS months_6,
       count(*) FILTER (back < 9) AS months_9,
       count(*) FILTER (back < 12) AS months_12
FROM months
GROUP BY ALL
HAVING bool_or(back = 0)
