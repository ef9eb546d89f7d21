SELECT *
FROM {backfill_monthly_features}
NATURAL JOIN (SELECT * EXCLUDE (period_window) FROM {history_3m})
NATURAL JOIN (SELECT * EXCLUDE (period_window) FROM {history_6m})
NATURAL JOIN (SELECT * EXCLUDE (period_window) FROM {history_9m})
NATURAL JOIN (SELECT * EXCLUDE (period_window) FROM {history_12m})
