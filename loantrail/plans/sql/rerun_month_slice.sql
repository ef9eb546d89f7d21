WITH root_corrected AS MATERIALIZED (
    SELECT * FROM {merge_corrections} WHERE snapshot_date = DATE '2024-02-29'
    UNION ALL BY NAME
    SELECT * FROM loan_snapshots WHERE snapshot_date < DATE '2024-02-29'
)
SELECT * FROM {backfill_monthly_features} WHERE snapshot_date != DATE '2024-02-29'
UNION ALL
SELECT * FROM {monthly_features on root_corrected}
