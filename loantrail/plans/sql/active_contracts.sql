SELECT COLUMNS(lambda name: name NOT IN ('loaded_at', 'correction_id'))
FROM loan_snapshots
WHERE customer_id IS NOT NULL
  AND day(snapshot_date + 1) = 1
  AND coalesce(date_diff('month', snapshot_date, loan_maturity_date), 0) >= 0
  AND coalesce(date_diff('month', snapshot_date, instr_maturity_date), 0) >= 0
  AND coalesce(date_diff('month', snapshot_date, instr_withdraw_date), 0) >= 0
