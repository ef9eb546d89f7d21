SELECT customer_id, snapshot_date, segment,
       if(d154 IS NULL, NULL, percent_rank() OVER by_balance) AS balance_rank,
       if(d123_d126 IS NULL, NULL, percent_rank() OVER by_payment) AS payment_rank,
       if(d148 IS NULL, NULL, percent_rank() OVER by_days) AS dpd_rank
FROM {backfill_monthly_features}
JOIN {customer_codes} USING (customer_id)
WINDOW by_balance AS (PARTITION BY snapshot_date, segment, d154 IS NULL ORDER BY d154),
       by_payment AS (PARTITION BY snapshot_date, segment, d123_d126 IS NULL ORDER BY d123_d126),
       by_days AS (PARTITION BY snapshot_date, segment, d148 IS NULL ORDER BY d148)
