WITH totals AS (
    SELECT snapshot_date, segment, region_code,
           count(*) AS customers,
           count(*) FILTER (dpd > 30) AS overdue_customers,
           sum(balance)::DECIMAL(28, 2) AS balance,
           sum(if(bureau_class > 2, balance, 0))::DECIMAL(28, 2) AS bad_balance
    FROM {customer_standing}
    JOIN {customer_codes} USING (customer_id)
    GROUP BY snapshot_date, CUBE (segment, region_code)
)
SELECT * REPLACE (coalesce(segment, 'all') AS segment, coalesce(region_code, 'all') AS region_code),
       bad_balance / if(balance = 0, 1, balance) AS bad_ratio
FROM totals
