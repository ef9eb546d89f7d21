WITH winners AS (SELECT * FROM {winning_corrections})
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS correction_id
FROM loan_snapshots ANTI JOIN winners USING (snapshot_date, instr_nbr)
UNION ALL
SELECT * EXCLUDE (change_type) FROM winners WHERE change_type = 'U'
