WITH months AS (SELECT * FROM {backfill_monthly_features})
SELECT m.customer_id, m.snapshot_date, m.lag, e.customer_id IS NOT NULL AS has_earlier,
       (m.d154 - e.d154) / if(e.d154 = 0, 1, e.d154) AS balance_growth,
       (m.d123_d126 - e.d123_d126) / if(e.d123_d126 = 0, 1, e.d123_d126) AS payment_growth,
       (m.d127 - e.d127) / if(e.d127 = 0, 1, e.d127) AS utilisation_growth,
       (m.ltv_ratio - e.ltv_ratio) / if(e.ltv_ratio = 0, 1, e.ltv_ratio) AS ltv_growth
FROM (SELECT *, unnest([1, 3, 6]) AS lag FROM months) m
LEFT JOIN months e
  ON e.customer_id = m.customer_id
 AND e.snapshot_date = last_day(m.snapshot_date - to_months(m.lag))
