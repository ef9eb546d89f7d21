WITH present AS (
    SELECT DISTINCT instr_nbr, snapshot_date FROM loan_snapshots WHERE day(snapshot_date + 1) = 1
)
SELECT a.instr_nbr,
       last_day(a.snapshot_date + 1) AS gap_start,
       date_trunc('month', b.snapshot_date)::DATE - 1 AS gap_end,
       date_diff('month', a.snapshot_date, b.snapshot_date)::INT - 1 AS missing_months
FROM present a
ASOF JOIN present b ON b.instr_nbr = a.instr_nbr AND a.snapshot_date < b.snapshot_date
WHERE missing_months > 0
