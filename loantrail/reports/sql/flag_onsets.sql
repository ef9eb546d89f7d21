WITH flags AS (
    SELECT customer_id, snapshot_date, feature AS flag, feature_value = 1 AS is_on
    FROM {monthly_values}
    WHERE feature IN (
        'd43_d46', 'd63', 'd64', 'd65', 'd66', 'd91_d94', 'd95_d98', 'd140_d143', 'd144_d147'
    )
)
SELECT m.customer_id, m.snapshot_date, m.flag, (
           SELECT max(e.snapshot_date) FROM flags e
           WHERE e.customer_id = m.customer_id AND e.flag = m.flag AND e.is_on
             AND e.snapshot_date < m.snapshot_date
       ) AS last_on_date
FROM flags m
JOIN flags p
  ON p.customer_id = m.customer_id AND p.flag = m.flag
 AND last_day(p.snapshot_date + 1) = m.snapshot_date
WHERE m.is_on AND NOT p.is_on
