SELECT * FROM {backfill_all_roots}
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
