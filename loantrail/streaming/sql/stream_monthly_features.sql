SELECT * FROM {backfill_monthly_features}
