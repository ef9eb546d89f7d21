SELECT * FROM {backfill_monthly_features} WHERE snapshot_date = DATE '2024-02-29'
