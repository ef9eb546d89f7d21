SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (status IS NULL) AS skipped,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status != 'accepted') AS rejected,
       sum(coalesce(instr_oustanding_lcy_amt, 0))::DECIMAL(28, 2) AS control_total
FROM loan_extract_lines
LEFT JOIN {load_snapshot_extract} USING (line_id)
GROUP BY ALL
