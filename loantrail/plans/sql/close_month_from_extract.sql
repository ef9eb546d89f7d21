WITH closed AS MATERIALIZED (
    SELECT * FROM loan_snapshots WHERE snapshot_date != DATE '2024-07-31'
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, status) FROM {load_snapshot_extract}
    WHERE snapshot_date = DATE '2024-07-31'
)
SELECT * FROM {backfill_all_roots on closed} WHERE snapshot_date = DATE '2024-07-31'
