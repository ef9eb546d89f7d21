SELECT customer_id, snapshot_date, feature, 12 AS period_window, feature_value
FROM (SELECT customer_id, snapshot_date, COLUMNS('^d\d')::DOUBLE FROM {history_12m})
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^d\d')))
