SELECT * EXCLUDE (correction_id, issued_at, change_type, reason_text), correction_id, change_type
FROM loan_corrections
WHERE change_type IN ('U', 'D')
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, instr_nbr ORDER BY issued_at DESC, correction_id DESC
) = 1
