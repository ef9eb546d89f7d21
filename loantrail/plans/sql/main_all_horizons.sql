SELECT * FROM {backfill_all_roots} WHERE snapshot_date = DATE '2024-02-29'
