-- One row per labelled review with features and 12-month feature.
SELECT feature, defaulted, round(v, 6) AS v
FROM (
    SELECT defaulted, COLUMNS('^d\d')::DOUBLE
    FROM {point_in_time_features}
    JOIN credit_reviews USING (review_id)
    WHERE snapshot_date IS NOT NULL AND defaulted IN (0, 1)
)
UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^d\d')))
