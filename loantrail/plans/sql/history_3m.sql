SELECT * FROM {backfill_all_roots} WHERE period_window = 3
