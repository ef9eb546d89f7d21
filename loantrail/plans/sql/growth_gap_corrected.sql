-- Walks every calendar month of every window, present or not.
WITH ltv AS (SELECT * FROM {monthly_ltv}),
months AS (
    SELECT m.customer_id, m.snapshot_date, r.d149 >= 1 AS holds,
           (m.ltv_ratio - p.ltv_ratio) / if(p.ltv_ratio = 0, 1, p.ltv_ratio) AS growth
    FROM ltv m
    JOIN {prev_month_ratio} r USING (customer_id, snapshot_date)
    LEFT JOIN ltv p
      ON p.customer_id = m.customer_id AND last_day(p.snapshot_date + 1) = m.snapshot_date
),
roots AS (SELECT customer_id, snapshot_date, unnest([3, 6, 9, 12]) AS period_window FROM ltv),
calendar AS (SELECT *, unnest(range(period_window))::INT AS back FROM roots),
walked AS (
    SELECT c.*, m.growth, m.holds IS TRUE AS holds,
           count(*) FILTER (m.holds) OVER (
               PARTITION BY c.customer_id, c.snapshot_date, c.period_window ORDER BY c.back
           ) AS stretch
    FROM calendar c
    LEFT JOIN months m
      ON m.customer_id = c.customer_id
     AND m.snapshot_date = last_day(c.snapshot_date - to_months(c.back))
),
stretches AS (
    SELECT customer_id, snapshot_date, period_window, stretch,
           sum(growth) AS growth, count(*) FILTER (NOT holds) AS idle
    FROM walked
    GROUP BY ALL
)
SELECT customer_id, snapshot_date, period_window,
       sum(growth / period_window) AS d19, max(idle) AS d103, max(stretch) AS holding_months
FROM stretches
GROUP BY ALL
