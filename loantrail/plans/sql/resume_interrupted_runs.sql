WITH entries AS (SELECT * FROM run_log WHERE job_name = 'LOAN_FEATURES'),
starts AS (
    SELECT root_date, max(log_id) AS log_id FROM entries
    WHERE step_name = 'MONTHLY' AND step_mark = 'BEGIN'
    GROUP BY ALL
)
SELECT f.*
FROM {backfill_all_roots} f
JOIN starts s ON s.root_date = f.snapshot_date
WHERE NOT EXISTS (
    SELECT 1 FROM entries e
    WHERE e.root_date = s.root_date AND e.log_id > s.log_id AND e.step_mark = 'END'
      AND e.step_name = 'FEATURES_' || f.period_window || 'M'
)
