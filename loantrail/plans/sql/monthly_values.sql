SELECT customer_id, snapshot_date, feature, 1 AS period_window, feature_value
FROM (
    SELECT customer_id, snapshot_date, COLUMNS('^(d\d|ltv)')::DOUBLE
    FROM {backfill_monthly_features}
)
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS('^(d\d|ltv)')))
