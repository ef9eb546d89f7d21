SELECT w.*, (
           SELECT count(DISTINCT c.correction_id) FROM loan_corrections c
           WHERE c.snapshot_date = w.snapshot_date AND c.instr_nbr = w.instr_nbr
             AND c.change_type IN ('U', 'D')
       ) AS corrections
FROM {winning_corrections} w
