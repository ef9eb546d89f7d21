SELECT * FROM {monthly_values}
UNION ALL
SELECT customer_id, snapshot_date, feature, 3, feature_value
FROM (SELECT customer_id, snapshot_date, COLUMNS('^d\d')::DOUBLE FROM {history_3m})
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^d\d')))
UNION ALL
SELECT customer_id, snapshot_date, feature, 6, feature_value
FROM (SELECT customer_id, snapshot_date, COLUMNS('^d\d')::DOUBLE FROM {history_6m})
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^d\d')))
UNION ALL
SELECT customer_id, snapshot_date, feature, 9, feature_value
FROM (SELECT customer_id, snapshot_date, COLUMNS('^d\d')::DOUBLE FROM {history_9m})
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^d\d')))
UNION ALL
SELECT * FROM {year_values}
