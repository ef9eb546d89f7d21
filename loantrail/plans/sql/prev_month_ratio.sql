WITH months AS (SELECT * FROM {monthly_balance_payment})
SELECT m.customer_id, m.snapshot_date, m.d154, m.d123_d126,
       m.d154 / if(p.d154 = 0, 1, p.d154) AS d149,
       m.d123_d126 / if(p.d123_d126 = 0, 1, p.d123_d126) AS d150
FROM months m
LEFT JOIN months p
  ON p.customer_id = m.customer_id AND last_day(p.snapshot_date + 1) = m.snapshot_date
