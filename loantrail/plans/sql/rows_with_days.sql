-- Active rows with their days past due, which only a row with both figures has.
SELECT *,
       CASE WHEN instr_dpd_no >= instr_dpd_max_no THEN instr_dpd_no
            WHEN instr_dpd_no < instr_dpd_max_no THEN instr_dpd_max_no END AS days
FROM {active_contracts}
